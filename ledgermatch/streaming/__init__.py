"""Structured Streaming jobs: keyed upserts of the feeds and live reconciliation."""
