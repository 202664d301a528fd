WITH requests AS (FROM backtest_requests)
SELECT request_id, ts, rules_held, signal, signal AND NOT lag(signal, 1, true) OVER (PARTITION BY request_id ORDER BY ts) AS rising
FROM ({{signals_of_requests}})
