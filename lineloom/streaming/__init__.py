"""Structured Streaming jobs that process incoming responses and snapshots."""
