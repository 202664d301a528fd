SELECT symbol, timeframe, series, ts, (row_number() OVER (PARTITION BY symbol, timeframe, series ORDER BY ts DESC))::INT AS recency,
       open, high, low, close, volume, rsi_14, ema_20, macd_line
FROM ohlc_bars LEFT JOIN indicator_bars USING (symbol, timeframe, ts) QUALIFY recency <= 10
