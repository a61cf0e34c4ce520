"""Structured Streaming jobs that read Parquet files from a landing directory."""
