"""Reusable DataFrame transformations shared by jobs, streams and reports."""
