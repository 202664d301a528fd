WITH RECURSIVE verdicts AS (
    -- For each strategy: whether to go long, to go short, to leave a long position, to stop it, and to leave a short one.
    SELECT symbol, timeframe, series, ts, close, row_number() OVER (PARTITION BY symbol, timeframe, series ORDER BY ts) AS n, MAP {
        'buildup': [buildup = 'long_buildup' AND volume_confirmed, buildup = 'short_buildup' AND volume_confirmed,
                    buildup = 'long_unwinding', false, buildup = 'short_covering'],
        'unwinding': [buildup = 'short_covering', buildup = 'long_unwinding', oi_change > 0, false, oi_change > 0]
    } AS by_strategy
    FROM ohlc_bars JOIN ({{open_interest_buildup}}) USING (symbol, timeframe, series, ts)
), with_own_stop AS (SELECT '' WHERE false),
{{trades_of_verdicts}}
