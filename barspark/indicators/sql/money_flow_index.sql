WITH flows AS (
    SELECT *, (high + low + close) / 3 AS price, price * greatest(volume, 0) AS flow,
           price - (last_high + last_low + last_close) / 3 AS rise
    FROM ({{numbered_bars}})
)
SELECT symbol, timeframe, series, ts,
       if(n > 14, 100 * sum(if(rise >= 1e-6, flow, 0)) OVER w / nullif(sum(if(abs(rise) >= 1e-6, flow, 0)) OVER w, 0), NULL) AS mfi
FROM flows WINDOW w AS (PARTITION BY sid ORDER BY n ROWS 13 PRECEDING)
