SELECT symbol, '5m' AS timeframe, bucket AS ts, arg_min(open, m.ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, m.ts) AS close, sum(volume)::BIGINT AS volume, strftime(bucket, '%Y-%m') AS month
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM ({{csv_minutes}})) m
GROUP BY symbol, bucket
