WITH RECURSIVE joined AS (
    SELECT symbol, timeframe, series, ts, close, aroon_oscillator AS lean, s.pattern IS NOT NULL AS star,
           close - cpr_tc AS over_top, close - cpr_bc AS over_bottom, close - r1 AS over_r1, close - wma_20 AS over_wma,
           if(ts::TIME >= TIME '09:30', close, NULL) AS late_close, orb_high, orb_low,
           if(previous_indecision, h.pattern, NULL) AS resolved, ha_close - ha_open AS ha_body,
           hma_20 - lag(hma_20) OVER w AS slope, min(low) OVER (w ROWS 2 PRECEDING) AS least_low, row_number() OVER w AS n
    FROM (SELECT *, ts::DATE AS session_date FROM ohlc_bars)
    JOIN ({{aroon}}) USING (symbol, timeframe, series, ts)
    JOIN ({{weighted_averages}}) USING (symbol, timeframe, series, ts)
    JOIN ({{heikin_ashi}}) h USING (symbol, timeframe, series, ts)
    LEFT JOIN (FROM ({{multi_candle_patterns}}) WHERE pattern = 'morning_star') s USING (symbol, timeframe, series, ts)
    LEFT JOIN ({{pivot_levels}}) USING (symbol, timeframe, series, session_date)
    LEFT JOIN (
        SELECT symbol, timeframe, series, ts::DATE AS session_date, max(high) AS orb_high, min(low) AS orb_low
        FROM ohlc_bars WHERE ts::TIME >= TIME '09:15' AND ts::TIME < TIME '09:30' GROUP BY ALL
    ) USING (symbol, timeframe, series, session_date)
    WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
), verdicts AS (
    -- For each strategy: whether to go long, to go short, to leave a long position, and to stop it.
    SELECT symbol, timeframe, series, ts, close, n, MAP {
        'central_pivot_range': [over_top >= 1e-6 AND lag(over_top) OVER w < 1e-6, over_bottom <= -1e-6 AND lag(over_bottom) OVER w > -1e-6, over_r1 >= 1e-6, false],
        'opening_range': [late_close - orb_high >= 1e-6, late_close - orb_low <= -1e-6, false, late_close - (orb_high + orb_low) / 2 <= -1e-6],
        'heikin_ashi': [resolved = 'very_bullish', resolved = 'very_bearish', ha_body <= -1e-6, false],
        'aroon': [lean >= 1e-6 AND lag(lean) OVER w < 1e-6, lean <= -1e-6 AND lag(lean) OVER w > -1e-6, lean <= -1e-6, false],
        'hull_slope': [slope >= 1e-6, slope <= -1e-6, over_wma <= -1e-6, false],
        'morning_star': [star, false, false, close - last_value(if(star, least_low, NULL) IGNORE NULLS) OVER w <= -1e-6]
    } AS by_strategy
    FROM joined WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
), with_own_stop AS (SELECT unnest(['opening_range', 'morning_star'])),
{{trades_of_verdicts}}
