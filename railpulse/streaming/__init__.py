"""Structured Streaming jobs over arriving stop loads."""
