WITH middles AS (
    SELECT *,
           if(n >= 9, (max(high) OVER (w ROWS 8 PRECEDING) + min(low) OVER (w ROWS 8 PRECEDING)) / 2, NULL) AS tenkan,
           if(n >= 26, (max(high) OVER (w ROWS 25 PRECEDING) + min(low) OVER (w ROWS 25 PRECEDING)) / 2, NULL) AS kijun,
           if(n >= 52, (max(high) OVER (w ROWS 51 PRECEDING) + min(low) OVER (w ROWS 51 PRECEDING)) / 2, NULL) AS m52
    FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n)
), clouds AS (
    SELECT *, lag((tenkan + kijun) / 2, 26) OVER w AS a, lag(m52, 26) OVER w AS b
    FROM middles WINDOW w AS (PARTITION BY sid ORDER BY n)
)
SELECT symbol, timeframe, series, ts, tenkan, kijun, a AS senkou_span_a, b AS senkou_span_b,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            WHEN close - a >= 1e-6 AND close - b >= 1e-6 THEN 'above'
            WHEN a - close >= 1e-6 AND b - close >= 1e-6 THEN 'below' ELSE 'inside' END AS cloud_side
FROM clouds
