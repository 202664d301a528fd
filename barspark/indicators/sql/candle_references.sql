WITH days AS (
    SELECT symbol, timeframe, series, ts::DATE AS day, lag(max(high)) OVER w AS yesterday_high,
           lag(min(low)) OVER w AS yesterday_low, lag(arg_max(close, ts)) OVER w AS yesterday_close
    FROM ohlc_bars GROUP BY symbol, timeframe, series, ts::DATE
    WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts::DATE)
)
SELECT symbol, timeframe, series, ts,
       first(open) OVER today AS today_open, max(high) OVER today AS today_high, min(low) OVER today AS today_low,
       yesterday_high, yesterday_low, yesterday_close,
       lag(high) OVER w AS previous_high, lag(low) OVER w AS previous_low, lag(close, 2) OVER w AS nth_close,
       coalesce(close > open AND lag(close > open) OVER w AND lag(close > open, 2) OVER w, false) AS last_3_rising,
       max(high) FILTER (ts::TIME = TIME '09:30') OVER today AS at_0930_high,
       max(low) FILTER (ts::TIME = TIME '09:30') OVER today AS at_0930_low
FROM (SELECT *, ts::DATE AS day FROM ohlc_bars) JOIN days USING (symbol, timeframe, series, day)
WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts),
       today AS (PARTITION BY symbol, timeframe, series, day ORDER BY ts)
