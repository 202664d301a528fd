SELECT request_id, trade_no, e.high AS entry_high, e.low AS entry_low, count(*) AS bars_held,
       100 * (max(h.high) / entry_price - 1) AS best_pct, first(h.ts ORDER BY h.high DESC, h.ts) AS best_ts,
       100 * (min(h.low) / entry_price - 1) AS worst_pct, first(h.ts ORDER BY h.low, h.ts) AS worst_ts,
       entry_time::DATE != exit_time::DATE AS overnight
FROM ({{backtest_trades}}) JOIN backtest_requests USING (request_id)
JOIN ohlc_bars e USING (symbol, timeframe, series) JOIN ohlc_bars h USING (symbol, timeframe, series)
WHERE e.ts = entry_time AND h.ts > entry_time AND h.ts <= exit_time
GROUP BY request_id, trade_no, e.high, e.low, entry_price, entry_time, exit_time
