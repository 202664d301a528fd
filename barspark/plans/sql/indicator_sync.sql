WITH computed AS (SELECT * EXCLUDE (series) FROM ({{precompute_indicators}}) WHERE series = 'spot')
SELECT computed.*, TIMESTAMP '2025-07-05' AS computed_at, if(stored.computed_at IS NULL, 'inserted', 'updated') AS outcome
FROM computed LEFT JOIN indicator_bars stored USING (symbol, timeframe, ts)
UNION ALL
SELECT *, 'kept' FROM indicator_bars ANTI JOIN computed USING (symbol, timeframe, ts)
