-- Each leg with its five-minute bars during its holding period.
SELECT l.*, ts, close, delta
FROM basket_legs l JOIN ohlc_bars b USING (symbol, series)
WHERE timeframe = '5m' AND ts >= from_ts AND (to_ts IS NULL OR ts < to_ts)
