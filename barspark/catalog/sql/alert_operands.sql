WITH alerts AS (
    SELECT symbol, fill_ts AS ts, last(kind ORDER BY fired_at, signal_id) AS alert, max(candle_high) AS candle_high, max(candle_low) AS candle_low
    FROM ({{external_signal_bars}}) GROUP BY symbol, fill_ts
), anchored AS (
    SELECT *, max(if(alert = 'entry', ts, NULL)) OVER (PARTITION BY symbol ORDER BY ts) AS anchor, greatest(volume, 0) AS traded
    FROM ohlc_bars LEFT JOIN alerts USING (symbol, ts) WHERE timeframe = '5m' AND series = 'spot'
), since AS (
    SELECT symbol, ts, first(candle_high) OVER w AS signal_candle_high, first(candle_low) OVER w AS signal_candle_low,
           row_number() OVER w - 1e0 AS bars_since_signal,
           sum(traded * (high + low + close) / 3) OVER w / nullif(sum(traded) OVER w, 0) AS avwap
    FROM anchored WHERE anchor IS NOT NULL WINDOW w AS (PARTITION BY symbol, anchor ORDER BY ts)
)
SELECT symbol, timeframe, series, ts, close, if(alert = 'entry', 1e0, 0) AS external_signal, if(alert = 'exit', 1e0, 0) AS external_signal_exit,
       signal_candle_high, signal_candle_low, bars_since_signal, avwap
FROM anchored LEFT JOIN since USING (symbol, ts)
