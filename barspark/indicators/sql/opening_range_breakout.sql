WITH ranges AS (
    SELECT symbol, timeframe, series, ts::DATE AS session_date, max(high) AS orb_high, min(low) AS orb_low
    FROM ohlc_bars WHERE timeframe IN ('1m', '5m', '15m') AND ts::TIME >= TIME '09:15' AND ts::TIME < TIME '09:30'
    GROUP BY ALL
)
SELECT r.*, (orb_high + orb_low) / 2 AS orb_mid,
       CASE WHEN close > orb_high THEN 'up' WHEN close < orb_low THEN 'down' END AS direction,
       ts AS breakout_ts, close AS breakout_close
FROM ranges r LEFT JOIN ohlc_bars b
  ON b.symbol = r.symbol AND b.timeframe = r.timeframe AND b.series = r.series AND ts::DATE = session_date
 AND ts::TIME >= TIME '09:30' AND (close > orb_high OR close < orb_low)
QUALIFY row_number() OVER (PARTITION BY r.symbol, r.timeframe, r.series, session_date ORDER BY ts) = 1
