"""Incrementally update stored tables from new exports and report changes caused by late-arriving data."""
