WITH linear AS (
    SELECT *,
           if(n >= 20, list_sum(list_transform(list(close) OVER (w ROWS 19 PRECEDING), lambda x, i: x * i)) / 210, NULL) AS wma_20,
           list_sum(list_transform(list(close) OVER (w ROWS 9 PRECEDING), lambda x, i: x * i)) / 55 AS wma_10
    FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n)
)
SELECT symbol, timeframe, series, ts, wma_20,
       if(n >= 23, list_sum(list_transform(list(2 * wma_10 - wma_20) OVER w, lambda x, i: x * i)) / 10, NULL) AS hma_20
FROM linear WINDOW w AS (PARTITION BY sid ORDER BY n ROWS 3 PRECEDING)
