SELECT symbol, series, bucket AS ts, arg_min(open, m.ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, m.ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS minutes
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM ({{current_upstream_bars}}) WHERE timeframe = '1m') m
GROUP BY symbol, series, bucket
