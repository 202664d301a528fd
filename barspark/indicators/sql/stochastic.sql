WITH ranges AS (
    SELECT *, if(n >= 14, max(high) OVER w, NULL) AS h, min(low) OVER w AS l
    FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n ROWS 13 PRECEDING)
), fast AS (SELECT *, 100 * (close - l) / nullif(h - l, 0) AS k FROM ranges), slow AS (
    SELECT *, (k + lag(k) OVER w + lag(k, 2) OVER w) / 3 AS d FROM fast WINDOW w AS (PARTITION BY sid ORDER BY n)
)
SELECT symbol, timeframe, series, ts, k AS stoch_k, d AS stoch_d, (d + lag(d) OVER w + lag(d, 2) OVER w) / 3 AS stoch_slow_d,
       -100 * (h - close) / nullif(h - l, 0) AS williams_r
FROM slow WINDOW w AS (PARTITION BY sid ORDER BY n)
