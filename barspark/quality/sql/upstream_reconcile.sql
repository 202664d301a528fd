SELECT symbol, timeframe, series, ts::DATE AS session_date,
       count(*) FILTER (u.open = b.open AND u.high = b.high AND u.low = b.low AND u.close = b.close AND u.volume = b.volume) AS matching,
       count(u.close + b.close) - matching AS differing,
       count(*) - count(b.close) AS only_upstream, count(*) - count(u.close) AS only_stored,
       max(abs(u.close - b.close)) AS max_close_diff
FROM ({{current_upstream_bars}}) u FULL JOIN ohlc_bars b USING (symbol, timeframe, series, ts)
GROUP BY symbol, timeframe, series, ts::DATE HAVING count(u.close) > 0
