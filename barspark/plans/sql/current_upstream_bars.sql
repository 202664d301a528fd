SELECT DISTINCT symbol, timeframe, series, ts, row_id, open, high, low, close, volume, strftime(ts, '%Y-%m') AS month
FROM upstream_bars WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, timeframe, series, ts)
