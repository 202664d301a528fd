WITH requests AS MATERIALIZED ({{payload_requests}}), listed AS (
    SELECT request_id, list({entry_time: entry_time, exit_time: exit_time, entry_price: entry_price, exit_price: exit_price,
                             pnl: pnl, pnl_pct: pnl_pct} ORDER BY trade_no) AS trades
    FROM ({{long_walk_of_requests}}) WHERE exit_reason IS NOT NULL GROUP BY request_id
)
SELECT payload_id, request_id IS NOT NULL AS success, symbol, timeframe, total_trades, win_rate, total_pnl, total_pnl_pct,
       max_drawdown_pct, if(success, coalesce(listed.trades, []), NULL) AS trades
FROM builder_payloads LEFT JOIN ({{summary_of_requests}}) ON request_id = payload_id LEFT JOIN listed USING (request_id)
