"""Structured Streaming jobs that incrementally update the silver and gold layers."""
