SELECT symbol, timeframe, count(served) AS deleted_rows, count(*) - count(served) AS remaining_rows
FROM ohlc_bars LEFT JOIN (SELECT DISTINCT symbol, timeframe, true AS served FROM upstream_bars) USING (symbol, timeframe)
GROUP BY symbol, timeframe
