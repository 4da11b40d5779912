"""Structured Streaming jobs over landed JSON Lines files."""
