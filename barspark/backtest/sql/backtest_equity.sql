WITH requests AS (FROM backtest_requests)
SELECT request_id, ts, in_position, equity, drawdown_pct FROM ({{long_walk_of_requests}})
