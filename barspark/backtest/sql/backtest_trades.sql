WITH requests AS (FROM backtest_requests)
SELECT request_id, trade_no, entry_time, exit_time, entry_price, exit_price, pnl, pnl_pct
FROM ({{long_walk_of_requests}}) WHERE exit_reason IS NOT NULL
