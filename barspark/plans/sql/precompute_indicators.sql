WITH bars AS (SELECT symbol, timeframe, series, ts, high, low, close FROM ohlc_bars)
SELECT * EXCLUDE (high, low, close) FROM ({{with_standard_indicators}})
