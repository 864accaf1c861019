"""Structured Streaming jobs. Batch boundaries, restarts and retries never change their results."""
