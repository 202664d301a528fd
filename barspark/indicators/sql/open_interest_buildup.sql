SELECT symbol, timeframe, series, ts, close - lag(close) OVER w AS price_change,
       open_interest - lag(open_interest) OVER w AS oi_change,
       CASE WHEN price_change * oi_change > 0 THEN if(oi_change > 0, 'long_buildup', 'long_unwinding')
            WHEN price_change * oi_change < 0 THEN if(oi_change > 0, 'short_buildup', 'short_covering') END AS buildup,
       row_number() OVER w >= 20 AND 20 * volume > sum(volume) OVER (w ROWS 19 PRECEDING) AS volume_confirmed
FROM ohlc_bars WHERE open_interest IS NOT NULL WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
