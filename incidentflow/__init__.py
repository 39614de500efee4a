"""incidentflow: Spark jobs over a feed of JSON incident reports.

Decode queue messages and export files into typed incident records, archive them by
hourly batch, keep per-batch top-N logs or exact running totals in replay-safe
tables, and report from them, on batch tables or Structured Streaming alike.
"""
