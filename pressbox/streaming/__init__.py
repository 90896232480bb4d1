"""Structured Streaming jobs: capture, event log, collector logs and live counts."""
