"""Structured Streaming loads. Results are independent of arrival order, batch size and restarts."""
