"""Data-quality checks that detect invalid, missing and stale data before it distorts indicators and backtests."""
