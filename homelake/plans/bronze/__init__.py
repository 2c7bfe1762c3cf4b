"""Idempotent ingestion of raw sales files and certificate pages, stored unmodified."""
