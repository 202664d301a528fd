WITH runs AS (
    FROM ({{ranged_requests}}) WHERE status = 'accepted' AND request_id IN (
        WITH requests AS (SELECT * REPLACE (exit_rules AS entry_rules) FROM backtest_requests)
        SELECT request_id FROM ({{validated_requests}}) WHERE status = 'accepted')
), listed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS rule_id
    FROM (SELECT *, true AS is_entry, unnest(rules) AS r FROM runs UNION ALL SELECT *, false, unnest(exit_rules) FROM runs)
), gaps AS (
    SELECT * EXCLUDE (vals), r.operator AS operator, {{rule_gap}} AS gap, lag(gap) OVER (PARTITION BY rule_id ORDER BY ts) AS last_gap
    FROM listed JOIN ({{operand_values}}) USING (symbol, timeframe, series)
), cases AS (
    SELECT request_id, logic, initial_capital, ts, close, is_entry, r.case_id AS case_id,
           bool_and({{rule_holds}} AND {{crossing_is_real}}) AS all_hold, bool_or({{rule_holds}} AND {{crossing_is_real}}) AS one_holds
    FROM gaps WHERE ts >= range_start AND ts < range_end GROUP BY ALL
), steps AS MATERIALIZED (
    SELECT request_id, initial_capital, ts, close, 1 AS side, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS n,
           if(lower(logic) = 'or', bool_or(all_hold) FILTER (is_entry), bool_and(all_hold) FILTER (is_entry)) AS signal,
           bool_or(one_holds AND NOT is_entry) AS told_to_leave
    FROM cases GROUP BY request_id, logic, initial_capital, ts, close
)
SELECT request_id, trade_no, entry_time, exit_time, entry_price, exit_price, pnl, pnl_pct, exit_reason
FROM ({{position_walk}}) WHERE exit_reason IS NOT NULL
