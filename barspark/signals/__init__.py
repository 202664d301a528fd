"""Multi-series signals: webhook alerts and multi-leg baskets."""
