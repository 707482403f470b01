"""Structured Streaming jobs: chained layer streams, KPI streams and the streaming risk scorer."""
