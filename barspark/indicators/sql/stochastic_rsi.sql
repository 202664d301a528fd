WITH strength AS (SELECT *, if(isnan(rsi_14), NULL, rsi_14) AS r FROM ({{precompute_indicators}})), placed AS (
    SELECT *, if(count(r) OVER w = 14 AND max(r) OVER w - min(r) OVER w >= 1e-6,
                 (r - min(r) OVER w) / (max(r) OVER w - min(r) OVER w), NULL) AS s
    FROM strength WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts ROWS 13 PRECEDING)
), smoothed AS (
    SELECT *, (s + lag(s) OVER w + lag(s, 2) OVER w) / 3 AS k
    FROM placed WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
)
SELECT symbol, timeframe, series, ts, s AS stoch_rsi, k AS stoch_rsi_k, (k + lag(k) OVER w + lag(k, 2) OVER w) / 3 AS stoch_rsi_d
FROM smoothed WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
