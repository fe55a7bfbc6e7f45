"""Structured Streaming landing of the hourly feed and its daily roll-ups."""
