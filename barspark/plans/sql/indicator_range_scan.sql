SELECT request_id, i.* EXCLUDE (symbol, timeframe, computed_at)
FROM ({{ranged_requests}}) JOIN indicator_bars i USING (symbol, timeframe)
WHERE range_end <= range_start + INTERVAL 1825 DAY AND ts >= range_start AND ts < range_end
