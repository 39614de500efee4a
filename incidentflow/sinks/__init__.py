"""Replay-safe Parquet sinks: every write is keyed by the batch that produced it."""
