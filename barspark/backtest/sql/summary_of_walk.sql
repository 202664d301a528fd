-- One row per accepted row of `requests`, from its positions in `walked`.
SELECT request_id, symbol, timeframe, count(ts) AS bars, count(pnl) AS total_trades,
       coalesce(100 * avg((pnl > 0)::INT), 0) AS win_rate, round(coalesce(sum(pnl), 0), 2) AS total_pnl,
       100 * total_pnl / v.initial_capital AS total_pnl_pct, coalesce(max(drawdown_pct), 0) AS max_drawdown_pct,
       coalesce(100 * (arg_max(equity, ts) / v.initial_capital - 1), 0) AS equity_return_pct
FROM ({{validated_requests}}) v LEFT JOIN walked USING (request_id)
WHERE status = 'accepted' GROUP BY request_id, symbol, timeframe, v.initial_capital
