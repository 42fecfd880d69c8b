"""Structured Streaming jobs that update their results incrementally.

Each job stores its checkpoint next to its output, so it resumes after a restart. Watermarks are not
used because arbitrarily late data must be included. The RocksDB state store holds running
aggregates and deduplication keys. Results are Parquet tables in which each micro-batch rewrites
only the affected key-range partitions.
"""
