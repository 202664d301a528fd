SELECT symbol, timeframe, series, ts,
       if(n >= 59 AND sum(abs(d)) OVER w >= 1e-6, 100 * sum(greatest(d, 0)) OVER w / sum(abs(d)) OVER w, NULL) AS tii
FROM (SELECT *, close - avg(close) OVER (PARTITION BY sid ORDER BY n ROWS 29 PRECEDING) AS d FROM ({{numbered_bars}}))
WINDOW w AS (PARTITION BY sid ORDER BY n ROWS 29 PRECEDING)
