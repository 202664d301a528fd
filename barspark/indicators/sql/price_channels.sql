WITH RECURSIVE b AS MATERIALIZED ({{numbered_bars}}), means AS (
    SELECT sid, n, close AS mid, tr AS atr FROM b WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n, mid + (close - mid) * (2 / 21) / (1 - pow(19 / 21, b.n)), atr + (tr - atr) * 0.05 / (1 - pow(0.95, b.n))
    FROM means m JOIN b ON b.sid = m.sid AND b.n = m.n + 1
)
SELECT symbol, timeframe, series, ts, mid AS keltner_mid, mid + 2 * atr AS keltner_upper, mid - 2 * atr AS keltner_lower,
       if(n >= 20, max(high) OVER w, NULL) AS donchian_upper, if(n >= 20, min(low) OVER w, NULL) AS donchian_lower,
       (donchian_upper + donchian_lower) / 2 AS donchian_mid,
       if(n >= 20, avg(close) OVER w + 2 * stddev_samp(close) OVER w, NULL) AS mrc_upper,
       if(n >= 20, avg(close) OVER w - 2 * stddev_samp(close) OVER w, NULL) AS mrc_lower
FROM b JOIN means USING (sid, n) WINDOW w AS (PARTITION BY sid ORDER BY n ROWS 19 PRECEDING)
