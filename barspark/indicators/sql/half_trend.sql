WITH RECURSIVE b AS MATERIALIZED (
    SELECT *, greatest(high, last_high) AS h, least(low, last_low) AS l FROM ({{numbered_bars}})
), levels AS (
    SELECT sid, n, tr AS atr, 1 AS direction, low AS level FROM b WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n, atr + (tr - atr) / 14 / (1 - pow(13 / 14, b.n)),
           CASE WHEN direction = 1 AND greatest(level, l) - (high + last_high) / 2 >= 1e-6 AND last_low - close >= 1e-6 THEN -1
                WHEN direction = -1 AND (low + last_low) / 2 - least(level, h) >= 1e-6 AND close - last_high >= 1e-6 THEN 1
                ELSE direction END AS turned,
           CASE WHEN turned != direction THEN if(turned = 1, l, h)
                WHEN direction = 1 THEN greatest(level, l) ELSE least(level, h) END
    FROM levels v JOIN b ON b.sid = v.sid AND b.n = v.n + 1
)
SELECT symbol, timeframe, series, ts, direction, level, level + atr AS channel_upper, level - atr AS channel_lower
FROM b JOIN levels USING (sid, n)
