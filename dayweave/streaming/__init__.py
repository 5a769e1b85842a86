"""Structured Streaming jobs for the heart-rate topic and its event log."""
