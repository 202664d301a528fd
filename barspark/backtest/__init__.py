"""Backtest declarative rules for a whole table of requests in one job.

A *run* is a row with a series key, ``range_start``, ``range_end`` and ``entry_rules``. Indicators
are computed once per series, joined to the runs that cover each bar (``signals``), converted to
positions (``positions``) and aggregated into trades, equity and summaries (``results``).
"""
