-- Every bar with a map from each operand's name to its value.
WITH bars AS (FROM ohlc_bars)
SELECT symbol, timeframe, series, ts, high, low, close, atr_14,
       MAP {'open': open, 'high': high, 'low': low, 'close': close, 'current_close': close, 'ema_9': ema_9,
            'ema_20': ema_20, 'ema_50': ema_50, 'ema_200': ema_200, 'sma_20': sma_20, 'sma_50': sma_50,
            'rsi_14': rsi_14, 'atr_14': atr_14, 'bb_upper_20': bb_upper_20, 'bb_lower_20': bb_lower_20,
            'macd_line': macd_line, 'macd_signal': macd_signal} AS vals
FROM ({{with_standard_indicators}})
