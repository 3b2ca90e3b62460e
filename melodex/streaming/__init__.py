"""Structured Streaming jobs that keep snapshots current as responses land."""
