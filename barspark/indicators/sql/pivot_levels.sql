WITH days AS (
    SELECT symbol, timeframe, series, max(high) AS h, min(low) AS l, (h + l + arg_max(close, ts)) / 3 AS p, (h + l) / 2 AS b,
           lead(ts::DATE) OVER (PARTITION BY symbol, timeframe, series ORDER BY ts::DATE) AS session_date
    FROM ohlc_bars GROUP BY symbol, timeframe, series, ts::DATE
)
SELECT symbol, timeframe, series, session_date, p AS pivot_point,
       2 * p - l AS r1, p + (h - l) AS r2, h + 2 * (p - l) AS r3, 2 * p - h AS s1, p - (h - l) AS s2, l - 2 * (h - p) AS s3,
       greatest(b, 2 * p - b) AS cpr_tc, least(b, 2 * p - b) AS cpr_bc, cpr_tc - cpr_bc AS cpr_width
FROM days WHERE session_date IS NOT NULL
