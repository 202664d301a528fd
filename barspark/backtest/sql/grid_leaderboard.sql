SELECT grid_id, param_no,
       (row_number() OVER (PARTITION BY grid_id ORDER BY round(avg(equity_return_pct), 6) DESC, param_no))::INT AS place,
       count(*) AS cells, count(*) FILTER (total_pnl > 0) AS profitable_cells, sum(total_trades)::BIGINT AS total_trades,
       avg(equity_return_pct) AS mean_return_pct, max(max_drawdown_pct) AS worst_drawdown_pct
FROM ({{grid_backtest}}) WHERE status = 'accepted' GROUP BY grid_id, param_no
