WITH requests AS MATERIALIZED ({{grid_cells}})
SELECT grid_id, symbol_no, param_no, v.symbol, label, status,
       total_trades, win_rate, total_pnl, total_pnl_pct, max_drawdown_pct, equity_return_pct
FROM ({{validated_requests}}) v LEFT JOIN ({{summary_of_requests}}) USING (request_id)
