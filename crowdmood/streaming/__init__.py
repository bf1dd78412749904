"""Structured Streaming jobs: landing posts, live coin sentiment and minute candles.

Each job reads its table as a file stream, keeps its progress in a
checkpoint under the shared checkpoint folder, and maintains plain Parquet
tables.  Every micro-batch write is idempotent, so a restart after a failure
re-runs the last batch without losing or double-counting rows.
"""
