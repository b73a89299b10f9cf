"""Table readers with declared schemas, line-file parsers and stored-table helpers."""
