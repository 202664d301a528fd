WITH slices AS (SELECT days, TIMESTAMP '2025-07-05' AS stop, stop - to_days(days) AS start FROM (VALUES (90), (365)) t(days))
SELECT symbol, timeframe, days, count(*) AS ohlc_rows,
       (SELECT count(*) FROM indicator_bars i
        WHERE i.symbol = b.symbol AND i.timeframe = b.timeframe AND i.ts >= start AND i.ts < stop) AS indicator_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ohlc_bars b JOIN slices ON ts >= start AND ts < stop WHERE series = 'spot' GROUP BY symbol, timeframe, days, start, stop
