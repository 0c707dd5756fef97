"""Structured Streaming: exactly-once ingestion of the accident feed and a
live accidents-per-month count."""
