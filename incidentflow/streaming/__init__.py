"""Structured Streaming jobs: the micro-batch fan-out and stateful aggregations."""
