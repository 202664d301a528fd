WITH bars AS (SELECT symbol, timeframe, series, ts, ingested_at >= TIMESTAMP '2025-07-01' AS is_new, high, low, close FROM ohlc_bars)
SELECT * EXCLUDE (high, low, close) FROM ({{with_standard_indicators}})
QUALIFY bool_or(is_new) OVER (PARTITION BY symbol, timeframe, series ORDER BY ts)
