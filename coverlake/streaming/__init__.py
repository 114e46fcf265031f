"""Structured Streaming jobs that ingest feed files from landing directories.

Records can arrive months late and must still be processed, so no job drops them by event time.
State is kept in RocksDB and in persisted tables, and each micro-batch writes only its changes.
"""
