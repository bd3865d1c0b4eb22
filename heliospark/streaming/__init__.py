"""Structured Streaming jobs that keep tables and published files up to date."""
