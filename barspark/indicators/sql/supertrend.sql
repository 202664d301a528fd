WITH RECURSIVE b AS MATERIALIZED (SELECT *, (high + low) / 2 AS mid FROM ({{numbered_bars}})), lines AS (
    SELECT sid, n, tr AS atr, mid + 3 * tr AS top, mid - 3 * tr AS bottom, 1 AS direction FROM b WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n, atr + (tr - atr) * 0.1 / (1 - pow(0.9, b.n)) AS a,
           if(top - (mid + 3 * a) >= 1e-6 OR last_close - top >= 1e-6, mid + 3 * a, top) AS new_top,
           if(mid - 3 * a - bottom >= 1e-6 OR bottom - last_close >= 1e-6, mid - 3 * a, bottom) AS new_bottom,
           CASE WHEN direction = 1 AND new_bottom - close >= 1e-6 THEN -1
                WHEN direction = -1 AND close - new_top >= 1e-6 THEN 1 ELSE direction END
    FROM lines l JOIN b ON b.sid = l.sid AND b.n = l.n + 1
)
SELECT symbol, timeframe, series, ts, if(direction = 1, bottom, top) AS supertrend, direction
FROM b JOIN lines USING (sid, n)
