WITH steps AS MATERIALIZED (
    SELECT symbol, timeframe, series, sid AS request_id, n, ts, close, 1e0 AS initial_capital, 1 AS side, false AS told_to_leave,
           coalesce(close - ema_20 >= 1e-6 AND rsi_14 - 50 >= 1e-6 AND NOT isnan(rsi_14), false) AS signal
    FROM ({{numbered_bars}}) JOIN ({{precompute_indicators}}) USING (symbol, timeframe, series, ts)
)
SELECT symbol, timeframe, series, entry_time, exit_time, entry_price, exit_price, pnl, pnl_pct
FROM ({{position_walk}}) WHERE exit_reason IS NOT NULL
