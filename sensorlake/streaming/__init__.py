"""Structured Streaming jobs. Each runs on a trigger interval, or processes the backlog and stops."""
