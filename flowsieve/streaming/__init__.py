"""Structured Streaming jobs with output independent of arrival order, batch size and restarts."""
