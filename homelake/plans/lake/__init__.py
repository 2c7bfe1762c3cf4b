"""End-to-end data lake pipeline: stages from raw files to gold, and reports on the stored data."""
