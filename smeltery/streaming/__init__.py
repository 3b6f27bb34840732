"""Structured Streaming jobs, with one warehouse commit per micro-batch."""
