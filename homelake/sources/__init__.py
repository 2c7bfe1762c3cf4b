"""Readers and writers for the input registers, raw text and JSON, and the lake's Parquet tables."""
