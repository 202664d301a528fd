SELECT basket_id, ts, legs, count(*) AS legs_quoted, count(*) FILTER (close - ema_20 >= 1e-6) AS legs_long,
       legs_long = legs AS signal
FROM ({{leg_bars}}) JOIN ({{precompute_indicators}}) USING (symbol, series, ts)
JOIN (SELECT basket_id, count(*) AS legs FROM basket_legs GROUP BY basket_id) USING (basket_id)
WHERE timeframe = '5m' GROUP BY basket_id, ts, legs
