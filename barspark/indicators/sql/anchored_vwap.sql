WITH anchored AS (
    SELECT b.*, (SELECT max(fired_at) FROM external_signals s
                 WHERE s.symbol = b.symbol AND fired_at <= b.ts AND lower(trim(kind, ' ')) = 'entry') AS anchor_at
    FROM ohlc_bars b WHERE timeframe = '5m' AND series = 'spot'
)
SELECT symbol, ts, anchor_at, count(*) OVER w AS anchored_bars,
       sum(greatest(volume, 0) * (high + low + close) / 3) OVER w / nullif(sum(greatest(volume, 0)) OVER w, 0) AS avwap
FROM anchored WHERE anchor_at IS NOT NULL WINDOW w AS (PARTITION BY symbol, anchor_at ORDER BY ts)
