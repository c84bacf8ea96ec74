"""Structured Streaming jobs that keep the clean ledger and its totals current."""
