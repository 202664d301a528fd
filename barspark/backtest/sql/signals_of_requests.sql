-- Each accepted row of `requests` with its bars, numbered, and its signal on them.
WITH gaps AS (
    SELECT request_id, initial_capital, ts, high, low, close, atr_14, r.operator AS operator, {{rule_gap}} AS gap
    FROM (SELECT *, unnest(rules) AS r FROM ({{validated_requests}}) WHERE status = 'accepted')
    JOIN ({{operand_values}}) USING (symbol, timeframe, series) WHERE ts >= range_start AND ts < range_end
)
SELECT request_id, initial_capital, ts, high, low, close, atr_14, (count(*) FILTER ({{rule_holds}}))::INT AS rules_held,
       rules_held = count(*) AS signal, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS n
FROM gaps GROUP BY request_id, initial_capital, ts, high, low, close, atr_14
