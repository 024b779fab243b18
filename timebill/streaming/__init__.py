"""Structured Streaming jobs that keep summaries, board totals, statuses and stored entries current."""
