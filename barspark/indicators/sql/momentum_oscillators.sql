WITH changes AS (
    SELECT *, 100 * (close / nullif(lag(close, 12) OVER w, 0) - 1) AS roc_12, (high + low) / 2 AS mid,
           100 * (close / nullif(lag(close, 14) OVER w, 0) - 1) + 100 * (close / nullif(lag(close, 11) OVER w, 0) - 1) AS r
    FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n)
)
SELECT symbol, timeframe, series, ts, roc_12,
       if(count(r) OVER (w ROWS 9 PRECEDING) = 10,
          list_sum(list_transform(list(r) OVER (w ROWS 9 PRECEDING), lambda x, i: x * i)) / 55, NULL) AS coppock_curve,
       if(n >= 34, avg(mid) OVER (w ROWS 4 PRECEDING) - avg(mid) OVER (w ROWS 33 PRECEDING), NULL) AS awesome_oscillator
FROM changes WINDOW w AS (PARTITION BY sid ORDER BY n)
