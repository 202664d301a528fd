-- Steps through `steps`, which has each request's bars with `signal`, `side` and `told_to_leave`.
WITH RECURSIVE walk AS (
    SELECT request_id, n, NULL::DOUBLE AS move, NULL::VARCHAR AS exit_reason, false AS in_position,
           NULL::TIMESTAMP AS entry_time, NULL::DOUBLE AS entry_price, 0 AS trade_no, initial_capital AS cash
    FROM steps WHERE n = 1
    UNION ALL
    SELECT s.request_id, s.n, if(in_position, 100 * side * (close - entry_price) / entry_price, NULL) AS m,
           CASE WHEN NOT in_position THEN NULL WHEN m <= -1 + 1e-9 THEN 'stop' WHEN m >= 2 - 1e-9 THEN 'target'
                WHEN told_to_leave THEN 'exit_rule' WHEN NOT signal THEN 'signal_lost' END AS reason,
           if(in_position, reason IS NULL, signal AND close > 0),
           if(in_position, entry_time, ts), if(in_position, entry_price, close),
           trade_no + (reason IS NOT NULL)::INT, if(reason IS NULL, cash, cash * close / entry_price)
    FROM walk w JOIN steps s ON s.request_id = w.request_id AND s.n = w.n + 1
)
SELECT *, ts AS exit_time, close AS exit_price, move AS pnl_pct,
       if(exit_reason IS NULL, NULL, round(side * (close - entry_price), 2)) AS pnl,
       if(in_position, cash * close / entry_price, cash) AS equity,
       100 * (1 - equity / max(equity) OVER (PARTITION BY request_id ORDER BY n)) AS drawdown_pct
FROM steps JOIN walk USING (request_id, n)
