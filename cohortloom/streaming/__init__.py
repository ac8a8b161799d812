"""Restartable Structured Streaming jobs. Each stores its tables and checkpoint in a single folder."""
