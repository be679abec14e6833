"""Structured Streaming jobs over lake rating files and raw rating text."""
