"""Structured Streaming jobs that keep the current tables and their reports up to date."""
