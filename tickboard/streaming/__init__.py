"""Structured Streaming jobs: the same results as the batch plans, emitted as windows close."""
