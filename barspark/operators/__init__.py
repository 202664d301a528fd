"""General DataFrame operators for ordered, skewed time-series data."""
