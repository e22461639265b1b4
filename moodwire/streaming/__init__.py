"""Structured Streaming jobs that can be safely stopped and restarted at any time."""
