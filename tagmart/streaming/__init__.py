"""Structured Streaming jobs over arriving question rows."""
