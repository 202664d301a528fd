('open', 'high', 'low', 'close', 'current_close', 'ema_9', 'ema_20', 'ema_50', 'ema_200', 'sma_20', 'sma_50',
 'rsi_14', 'atr_14', 'bb_upper_20', 'bb_lower_20', 'macd_line', 'macd_signal')
