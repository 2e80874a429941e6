"""Structured Streaming jobs that keep tables and metrics up to date and resume from checkpoints."""
