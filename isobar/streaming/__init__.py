"""Structured Streaming jobs over archives as they land."""
