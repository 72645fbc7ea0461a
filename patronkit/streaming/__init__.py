"""Structured Streaming jobs on the live message feed."""
