WITH RECURSIVE b AS MATERIALIZED (
    SELECT *, high - last_high AS up, last_low - low AS down FROM ({{numbered_bars}})
), sums AS (
    SELECT sid, n, 0e0 AS plus, 0e0 AS minus, 0e0 AS span, 0e0 AS dx, 0e0 AS weight FROM b WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n,
           plus * 13 / 14 + if(up - down >= 1e-6 AND up >= 1e-6, up, 0) AS p,
           minus * 13 / 14 + if(down - up >= 1e-6 AND down >= 1e-6, down, 0) AS m,
           span * 13 / 14 + tr, dx * 13 / 14 + if(p + m = 0, 0, 100 * abs(p - m) / (p + m)), weight * 13 / 14 + 1
    FROM sums s JOIN b ON b.sid = s.sid AND b.n = s.n + 1
)
SELECT symbol, timeframe, series, ts, 100 * plus / nullif(span, 0) AS di_plus,
       100 * minus / nullif(span, 0) AS di_minus, dx / nullif(weight, 0) AS adx
FROM b JOIN sums USING (sid, n)
