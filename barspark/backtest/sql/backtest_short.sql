WITH requests AS MATERIALIZED (FROM ({{payload_requests}}) WHERE direction = 'bearish'), steps AS MATERIALIZED (
    SELECT *, -1 AS side, false AS told_to_leave FROM ({{signals_of_requests}})
)
SELECT request_id AS payload_id, trade_no, entry_time, exit_time, entry_price, exit_price, pnl, pnl_pct
FROM ({{position_walk}}) WHERE exit_reason IS NOT NULL
