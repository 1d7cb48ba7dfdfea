"""Structured Streaming jobs. Their results don't depend on arrival order, batch size or restarts."""
