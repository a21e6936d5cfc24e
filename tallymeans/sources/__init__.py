"""Readers and writers for Parquet tables, job text formats and state persisted between runs."""
