"""Structured Streaming jobs over arriving message rows and export files."""
