WITH built AS (
    SELECT symbol, series, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS minutes, arg_min(open, ts) AS o,
           max(high) AS h, min(low) AS l, arg_max(close, ts) AS c, sum(volume)::BIGINT AS v
    FROM ohlc_bars WHERE timeframe = '1m' GROUP BY ALL
)
SELECT symbol, series, ts, minutes, open - o AS open_diff, high - h AS high_diff, low - l AS low_diff, close - c AS close_diff,
       volume - v AS volume_diff
FROM ohlc_bars JOIN built USING (symbol, series)
WHERE timeframe = '5m' AND ts = bucket AND NOT (open = o AND high = h AND low = l AND close = c AND volume = v)
