WITH batch AS (SELECT symbol, timeframe, ts, sma_20, sma_50 FROM ({{precompute_indicators}}) WHERE series = 'spot')
FROM indicator_bars ANTI JOIN batch USING (symbol, timeframe, ts)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-07-05' AS computed_at
FROM batch LEFT JOIN (SELECT * EXCLUDE (sma_20, sma_50, computed_at) FROM indicator_bars) USING (symbol, timeframe, ts)
