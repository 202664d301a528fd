WITH requests AS (FROM backtest_requests), resolved AS (
    SELECT request_id, ts, close,
           map_concat(map_from_entries(list((operand, indicator_value))),
                      MAP {'open': open, 'high': high, 'low': low, 'close': close, 'current_close': close}) AS vals
    FROM ({{resolved_values}}) GROUP BY request_id, ts, open, high, low, close
), gaps AS (
    SELECT request_id, initial_capital, ts, close, r.operator AS operator, {{rule_gap}} AS gap
    FROM (SELECT *, unnest(rules) AS r FROM ({{validated_requests}})) JOIN resolved USING (request_id)
), steps AS MATERIALIZED (
    SELECT request_id, initial_capital, ts, close, bool_and({{rule_holds}}) AS signal,
           1 AS side, false AS told_to_leave, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS n
    FROM gaps GROUP BY request_id, initial_capital, ts, close
), walked AS ({{position_walk}})
FROM ({{summary_of_walk}})
