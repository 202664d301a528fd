-- Whether each usable template holds on each bar, with real crossings.
WITH gaps AS (
    SELECT slug, purpose, rule_name, operator, symbol, timeframe, series, ts, close,
           vals[left_operand] - if(right_operand IS NULL, coalesce(right_value, 0), vals[right_operand]) AS gap,
           lag(gap) OVER (PARTITION BY slug, purpose, rule_name, symbol, timeframe, series ORDER BY ts) AS last_gap
    FROM ({{usable_templates}}), ({{operand_values}})
)
SELECT * EXCLUDE (gap, last_gap, operator), {{rule_holds}} AND {{crossing_is_real}} AS hit FROM gaps
