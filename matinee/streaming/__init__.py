"""Structured Streaming jobs over the stock feeds, the action log and lookup requests."""
