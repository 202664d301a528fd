WITH winners AS (FROM ({{current_upstream_bars}}) SEMI JOIN instruments USING (symbol))
SELECT symbol, timeframe, series, ts, w.open, w.high, w.low, w.close, w.volume, open_interest, delta,
       'upstream' AS source, TIMESTAMP '2025-07-05' AS ingested_at, if(b.source IS NULL, 'inserted', 'updated') AS outcome
FROM winners w LEFT JOIN ohlc_bars b USING (symbol, timeframe, series, ts)
UNION ALL
SELECT *, 'kept' FROM ohlc_bars ANTI JOIN winners USING (symbol, timeframe, series, ts)
