SELECT symbol, timeframe, series, ts, (sum(greatest(volume, 0)) OVER w)::BIGINT AS session_volume,
       sum(greatest(volume, 0) * (high + low + close) / 3) OVER w / nullif(session_volume, 0) AS vwap
FROM ohlc_bars WINDOW w AS (PARTITION BY symbol, timeframe, series, ts::DATE ORDER BY ts)
