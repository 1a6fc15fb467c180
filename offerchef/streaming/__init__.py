"""Structured Streaming jobs for incoming offers and model logs."""
