WITH closes AS (
    SELECT symbol, date_trunc('hour', ts) AS hour, arg_max(close, ts) AS close
    FROM ohlc_bars WHERE timeframe = '5m' AND series = 'spot' AND close > 0 GROUP BY ALL
), returns AS (
    SELECT c.symbol, c.hour, c.close / p.close - 1 AS r
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.hour = c.hour - INTERVAL 1 HOUR
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_hours, corr(a.r, b.r) AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY a.symbol, b.symbol
HAVING common_hours >= 18 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND correlation >= 0.85
