"""Structured Streaming jobs that keep a stored result up to date and resume after a restart."""
