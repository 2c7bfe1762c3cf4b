"""Data quality checks and reports for every layer and the underlying object store."""
