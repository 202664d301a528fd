WITH RECURSIVE ranges AS (
    SELECT symbol, series, day, if(count(*) OVER w = 5, max(high) OVER w, NULL) AS top, if(count(*) OVER w = 5, min(low) OVER w, NULL) AS bottom
    FROM (SELECT symbol, series, ts::DATE AS day, max(high) AS high, min(low) AS low FROM ohlc_bars WHERE timeframe = '5m' GROUP BY ALL)
    WINDOW w AS (PARTITION BY symbol, series ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), measured AS (
    SELECT symbol, timeframe, series, ts, close, close - ema_20 AS over_ema, close - hour_ema_20 AS over_hour_ema,
           hour_close - hour_ema_20 AS hourly_lead, close - top AS over_top, close - bottom AS over_bottom
    FROM (SELECT *, ts::DATE AS day FROM ohlc_bars WHERE timeframe = '5m')
    JOIN ({{multi_timeframe_signals}}) USING (symbol, series, ts) JOIN ranges USING (symbol, series, day)
), verdicts AS (
    -- For each strategy: whether to go long, to go short, to leave a long position, to stop it, and to leave a short one.
    SELECT symbol, timeframe, series, ts, close, row_number() OVER w AS n, MAP {
        'hourly_trend': [over_ema >= 1e-6 AND lag(over_ema) OVER w < 1e-6 AND hourly_lead >= 1e-6, false, over_ema <= -1e-6, false, false],
        'daily_breakout': [over_top >= 1e-6 AND lag(over_top) OVER w < 1e-6, over_bottom <= -1e-6 AND lag(over_bottom) OVER w > -1e-6,
                           over_hour_ema <= -1e-6, false, over_hour_ema >= 1e-6]
    } AS by_strategy
    FROM measured WINDOW w AS (PARTITION BY symbol, series ORDER BY ts)
), with_own_stop AS (SELECT '' WHERE false),
{{trades_of_verdicts}}
