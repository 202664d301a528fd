WITH tiers AS (
    SELECT 1 AS rank, 'store' AS tier, symbol, timeframe, series, ts, close, volume FROM ohlc_bars
    UNION ALL SELECT 2, 'upstream', symbol, timeframe, series, ts, close, volume FROM ({{current_upstream_bars}})
    UNION ALL SELECT 3, 'csv', symbol, '5m', 'spot', ts, close, volume FROM ({{csv_import}})
    UNION ALL SELECT 3, 'csv', symbol, '1m', 'spot', ts, close, volume FROM ({{csv_minutes}})
), served AS (
    FROM ({{ranged_requests}}) JOIN tiers USING (symbol, timeframe, series) WHERE ts >= range_start AND ts < range_end
    QUALIFY rank = min(rank) OVER (PARTITION BY request_id)
)
SELECT request_id, coalesce(min(tier), 'none') AS tier, count(ts) AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(close, ts) AS last_close, sum(volume)::BIGINT AS volume
FROM backtest_requests LEFT JOIN served USING (request_id) GROUP BY request_id
