"""Gold layer: market indicators per area and period, and dashboard metrics."""
