"""Structured Streaming jobs that keep cleaned tables, statistics and answers up to date."""
