"""Structured Streaming jobs: hourly sensor sums, raw-topic archive, exactly-once landed files."""
