"""Structured Streaming jobs. Batch boundaries, replays and restarts never change their results."""
