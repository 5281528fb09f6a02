"""Structured Streaming jobs over arriving claim rows."""
