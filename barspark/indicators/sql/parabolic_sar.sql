WITH RECURSIVE b AS MATERIALIZED (
    SELECT *, max(high) OVER w AS two_high, min(low) OVER w AS two_low
    FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
), stops AS (
    SELECT sid, n, low AS candidate, false AS flipped, false AS extended,
           1 AS direction, low AS sar, high AS extreme, 2e-2 AS factor
    FROM b WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n,
           if(direction = 1, least(sar + factor * (extreme - sar), two_low),
              greatest(sar + factor * (extreme - sar), two_high)) AS c,
           if(direction = 1, c - low, high - c) >= 1e-6 AS flips,
           if(direction = 1, high - extreme, extreme - low) >= 1e-6 AS extends,
           if(flips, -direction, direction), if(flips, extreme, c),
           CASE WHEN flips THEN if(direction = 1, low, high) WHEN extends THEN if(direction = 1, high, low) ELSE extreme END,
           CASE WHEN flips THEN 0.02 WHEN extends THEN least(factor + 0.02, 0.2) ELSE factor END
    FROM stops s JOIN b ON b.sid = s.sid AND b.n = s.n + 1
)
SELECT symbol, timeframe, series, ts, sar, direction FROM b JOIN stops USING (sid, n)
