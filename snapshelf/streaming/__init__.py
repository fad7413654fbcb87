"""Structured Streaming jobs over notifications and run logs."""
