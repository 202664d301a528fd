WITH RECURSIVE b AS MATERIALIZED (
    SELECT *, (high + low) / 2 AS m, min((high + low) / 2) OVER w AS l, max((high + low) / 2) OVER w AS h
    FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n ROWS 9 PRECEDING)
), steps AS (
    SELECT sid, n, 0e0 AS v, NULL::DOUBLE AS fisher, NULL::DOUBLE AS fisher_signal FROM b WHERE n = 9
    UNION ALL
    SELECT b.sid, b.n, greatest(-0.999, least(0.999, 0.66 * if(h - l < 1e-6, 0, (m - l) / (h - l) - 0.5) + 0.67 * v)) AS x,
           0.5 * ln((1 + x) / (1 - x)) + 0.5 * coalesce(fisher, 0), fisher
    FROM steps s JOIN b ON b.sid = s.sid AND b.n = s.n + 1
)
SELECT symbol, timeframe, series, ts, fisher, fisher_signal FROM b LEFT JOIN steps USING (sid, n)
