WITH RECURSIVE b AS MATERIALIZED ({{numbered_bars}}), candles AS (
    SELECT sid, n, (open + close) / 2 AS ha_open, (open + high + low + close) / 4 AS ha_close FROM b WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n, (ha_open + ha_close) / 2, (open + high + low + close) / 4
    FROM candles c JOIN b ON b.sid = c.sid AND b.n = c.n + 1
), classed AS (
    SELECT *, greatest(high, ha_open, ha_close) AS ha_high, least(low, ha_open, ha_close) AS ha_low,
           if(abs(ha_close - ha_open) < 0.3 * (ha_high - ha_low) + 1e-6, '_indecision', '') AS suffix,
           CASE WHEN ha_close - ha_open >= 1e-6 THEN if(ha_open - ha_low < 1e-6, 'very_bullish', 'bullish' || suffix)
                WHEN ha_open - ha_close >= 1e-6 THEN if(ha_high - ha_open < 1e-6, 'very_bearish', 'bearish' || suffix)
           END AS pattern
    FROM b JOIN candles USING (sid, n)
)
SELECT symbol, timeframe, series, ts, ha_open, ha_high, ha_low, ha_close, pattern,
       coalesce(lag(pattern) OVER (PARTITION BY sid ORDER BY n) LIKE '%indecision', false) AS previous_indecision
FROM classed
