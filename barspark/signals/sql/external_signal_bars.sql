WITH spot AS (FROM ohlc_bars WHERE timeframe = '5m' AND series = 'spot')
SELECT signal_id, s.symbol, kind, fired_at, c.ts AS candle_ts, c.high AS candle_high, c.low AS candle_low,
       f.ts AS fill_ts, f.open AS fill_price
FROM ({{usable_signals}}) s
ASOF LEFT JOIN spot c ON s.symbol = c.symbol AND fired_at >= c.ts
ASOF LEFT JOIN spot f ON s.symbol = f.symbol AND fired_at < f.ts
