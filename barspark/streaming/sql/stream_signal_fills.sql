SELECT signal_id, s.symbol, kind, fired_at, ts AS fill_ts, open AS fill_price
FROM ({{usable_signals}}) s LEFT JOIN upstream_bars b
  ON b.symbol = s.symbol AND timeframe = '5m' AND series = 'spot' AND open IS NOT NULL
 AND ts > fired_at AND ts <= fired_at + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY ts, row_id) = 1
