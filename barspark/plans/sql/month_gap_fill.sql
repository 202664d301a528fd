WITH stored AS (SELECT *, strftime(ts, '%Y-%m') AS month FROM ohlc_bars), filled AS (
    SELECT *, 'store' AS tier FROM stored
    UNION ALL BY NAME
    SELECT *, 'upstream' AS tier FROM ({{current_upstream_bars}}) ANTI JOIN stored USING (symbol, timeframe, series, month)
)
SELECT symbol, timeframe, series, month, tier, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(volume)::BIGINT AS volume
FROM filled GROUP BY ALL
