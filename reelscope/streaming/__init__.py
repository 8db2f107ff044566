"""Structured Streaming jobs over arriving landed records."""
