"""Structured Streaming jobs over the live call log and the order feed."""
