"""Structured Streaming jobs over request rows arriving as files in the landing folder."""
