"""Jobs run incrementally over arriving files with Structured Streaming."""
