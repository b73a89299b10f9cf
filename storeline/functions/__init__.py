"""Reusable column expressions: amount and time parsing, tokens, shape checks."""
