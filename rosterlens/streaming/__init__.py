"""Structured Streaming jobs for arriving roster exports and roster rows."""
