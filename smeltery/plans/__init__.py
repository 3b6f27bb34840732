"""Batch jobs. Each reads its input, commits to the warehouse and returns a report."""
