SELECT symbol, timeframe, ts, computed_at IS NOT NULL AS matched,
       coalesce(last_value(COLUMNS('^(ema|sma|rsi|atr|bb|macd)_.*') IGNORE NULLS)
                OVER (PARTITION BY symbol, timeframe ORDER BY ts), 0) AS "\0"
FROM (SELECT symbol, timeframe, ts FROM ohlc_bars WHERE series = 'spot') LEFT JOIN indicator_bars USING (symbol, timeframe, ts)
