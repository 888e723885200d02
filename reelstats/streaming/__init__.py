"""Structured Streaming jobs that keep derived tables current as data arrives.

Each job reads a stream (a folder where Parquet files or raw exports land),
keeps its progress and state in a checkpoint folder and writes a table that
readers can query at any time.  Stopping and restarting a job with the same
checkpoint neither loses nor repeats input.
"""
