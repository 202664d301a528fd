SELECT symbol, timeframe, list_sort(list(DISTINCT strftime(ts, '%Y-%m'))) AS months,
       strftime(min(ts), '%Y-%m-%dT%H:%M:%SZ') AS min_ts, strftime(max(ts), '%Y-%m-%dT%H:%M:%SZ') AS max_ts, count(*) AS bars
FROM ohlc_bars GROUP BY symbol, timeframe
