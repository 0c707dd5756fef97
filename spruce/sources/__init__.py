"""Readers and writers: the accident feed, area tables, lookup tables, CSV,
Parquet, JDBC and idempotent writes."""
