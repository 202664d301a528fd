WITH RECURSIVE requests AS (FROM backtest_requests), steps AS MATERIALIZED ({{signals_of_requests}}), walk AS (
    SELECT request_id, n, NULL::VARCHAR AS reason, false AS held, 0 AS trade_no,
           NULL::TIMESTAMP AS entry_time, NULL::DOUBLE AS entry_price, NULL::DOUBLE AS stop_price, NULL::DOUBLE AS target_price
    FROM steps WHERE n = 1
    UNION ALL
    SELECT s.request_id, s.n,
           CASE WHEN held AND stop_price - close >= 1e-6 THEN 'stop' WHEN held AND close - target_price >= 1e-6 THEN 'target' END AS why,
           if(held, why IS NULL, signal AND close > 0) AS holds, trade_no + (holds AND NOT held)::INT,
           if(held, entry_time, ts), if(held, entry_price, close),
           if(held, stop_price, close - 2 * atr_14), if(held, target_price, close + 3 * atr_14)
    FROM walk w JOIN steps s ON s.request_id = w.request_id AND s.n = w.n + 1
)
SELECT request_id, trade_no, entry_time, if(held, NULL, ts) AS exit_time, entry_price, if(held, NULL, close) AS exit_price,
       round(exit_price - entry_price, 2) AS pnl, stop_price, target_price, coalesce(reason, 'open') AS exit_reason
FROM walk JOIN steps USING (request_id, n)
QUALIFY reason IS NOT NULL OR held AND n = max(n) OVER (PARTITION BY request_id)
