WITH placed AS (
    SELECT *, time_bucket(to_minutes(minutes), ts) AS bucket
    FROM ohlc_bars, (VALUES ('15m', 15), ('1h', 60), ('1d', 1440)) t(target, minutes) WHERE timeframe = '5m'
)
SELECT symbol, target AS timeframe, series, bucket AS ts, arg_min(open, p.ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, p.ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS source_bars
FROM placed p GROUP BY symbol, target, series, bucket
