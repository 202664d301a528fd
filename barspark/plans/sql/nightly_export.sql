SELECT * EXCLUDE (row_id) FROM ({{current_upstream_bars}})
WHERE timeframe = '5m' AND ts >= TIMESTAMP '2025-07-05' - INTERVAL 1825 DAY AND ts < TIMESTAMP '2025-07-05'
