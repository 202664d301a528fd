-- Every bar with its series' id, its number in that series and its true range.
SELECT *, dense_rank() OVER (ORDER BY symbol, timeframe, series) AS sid, row_number() OVER w AS n,
       greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr,
       lag(high) OVER w AS last_high, lag(low) OVER w AS last_low, lag(close) OVER w AS last_close
FROM ohlc_bars WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
