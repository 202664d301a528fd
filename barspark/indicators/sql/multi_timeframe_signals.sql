WITH fine AS (
    WITH bars AS (FROM ohlc_bars WHERE timeframe = '5m') FROM ({{with_standard_indicators}})
), hours AS (
    WITH bars AS (
        SELECT symbol, timeframe, series, date_trunc('hour', ts) AS ts, arg_max(close, ts) AS close, 0e0 AS high, 0e0 AS low
        FROM ohlc_bars WHERE timeframe = '5m' GROUP BY symbol, timeframe, series, date_trunc('hour', ts)
    ) FROM ({{with_standard_indicators}})
)
SELECT f.symbol, f.series, f.ts, f.ema_20, h.ts AS hour_ts, h.close AS hour_close, h.ema_20 AS hour_ema_20,
       coalesce(f.close - f.ema_20 >= 1e-6 AND h.close - h.ema_20 >= 1e-6, false) AS signal
FROM fine f ASOF LEFT JOIN hours h ON f.symbol = h.symbol AND f.series = h.series AND date_trunc('hour', f.ts) > h.ts
