steps AS MATERIALIZED (
    SELECT * EXCLUDE (v), dense_rank() OVER (ORDER BY strategy, symbol, timeframe, series) AS run,
           (v[1] IS TRUE)::INT - (v[2] IS TRUE)::INT AS wish, v[3] AS leave, v[4] AS stop, v[5] AS cover,
           strategy IN (FROM with_own_stop) AS own_stop
    FROM (SELECT * EXCLUDE (by_strategy), unnest(map_keys(by_strategy)) AS strategy, unnest(map_values(by_strategy)) AS v FROM verdicts)
), walk AS (
    SELECT run, n, NULL::VARCHAR AS exit_reason, 0 AS held, 0 AS closed_side, ts AS entry_time, close AS entry_price, 0 AS trade_no
    FROM steps WHERE n = 1
    UNION ALL
    SELECT s.run, s.n,
           CASE WHEN held = 0 THEN NULL
                WHEN NOT own_stop AND 100 * held * (close / entry_price - 1) <= -1 + 1e-9 THEN 'stop'
                WHEN 100 * held * (close / entry_price - 1) >= 2 - 1e-9 THEN 'target'
                WHEN held = 1 AND stop THEN 'stop_loss' WHEN held = 1 AND leave OR held = -1 AND cover THEN 'exit_rule' END AS reason,
           CASE WHEN held = 0 AND close > 0 THEN wish WHEN reason IS NULL THEN held ELSE 0 END, held,
           if(held = 0, ts, entry_time), if(held = 0, close, entry_price), trade_no + (reason IS NOT NULL)::INT
    FROM walk w JOIN steps s ON s.run = w.run AND s.n = w.n + 1
)
SELECT strategy, symbol, timeframe, series, trade_no, if(closed_side = 1, 'long', 'short') AS side, entry_time,
       ts AS exit_time, entry_price, close AS exit_price, round(closed_side * (close - entry_price), 2) AS pnl, exit_reason
FROM steps JOIN walk USING (run, n) WHERE exit_reason IS NOT NULL
