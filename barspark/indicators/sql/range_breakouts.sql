SELECT symbol, timeframe, series, ts, if(close > range_high, 'up', 'down') AS direction, close, range_high, range_low,
       (range_high + range_low) / 2 AS range_mid
FROM (SELECT *, max(high) OVER w AS range_high, min(low) OVER w AS range_low
      FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
WHERE n > 20 AND (close > range_high OR close < range_low)
