WITH requests AS MATERIALIZED ({{grid_cells}}), scores AS (
    SELECT request_id, date_trunc('month', exit_time) AS month, count(*) AS trades, round(sum(pnl), 2) AS score
    FROM ({{long_walk_of_requests}}) WHERE exit_reason IS NOT NULL GROUP BY ALL
), months AS (SELECT DISTINCT grid_id, symbol_no, month FROM scores JOIN requests USING (request_id))
SELECT grid_id, symbol_no, strftime(m.month, '%Y-%m') AS train_month, symbol, param_no, coalesce(train.score, 0) AS train_pnl,
       coalesce(test.trades, 0) AS test_trades, coalesce(test.score, 0) AS test_pnl
FROM months m JOIN ({{validated_requests}}) c USING (grid_id, symbol_no)
LEFT JOIN scores train ON train.request_id = c.request_id AND train.month = m.month
LEFT JOIN scores test ON test.request_id = c.request_id AND test.month = m.month + INTERVAL 1 MONTH
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY grid_id, symbol_no, m.month ORDER BY train_pnl DESC, param_no) = 1
