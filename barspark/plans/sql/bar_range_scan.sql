SELECT request_id, ts, open, high, low, close, volume
FROM ({{ranged_requests}}) JOIN ohlc_bars USING (symbol, timeframe, series)
WHERE range_end <= range_start + INTERVAL 1825 DAY AND ts >= range_start AND ts < range_end
