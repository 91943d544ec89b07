"""Structured Streaming jobs over a folder of landed dump files."""
