"""Technical indicators. Each takes bars and returns per-bar indicator columns for all series at once.

Windows are row-based, not time-based: data and overnight gaps are ignored unless an indicator is session-based.
No value depends on a future bar, so there is no look-ahead bias.
"""
