-- The request of each payload whose body, times and rules can be read.
WITH mapped AS (
    SELECT payload_id, bool_or(rejected) AS rejected,
           list({left_indicator: left_indicator, operator: operator, right_value: right_value,
                 right_indicator: right_indicator, case_id: case_id}) FILTER (side = 'entry') AS mapped_rules
    FROM ({{builder_rule_mapping}}) GROUP BY payload_id
), timed AS (
    SELECT *, [j ->> 'start', j ->> 'end'] AS texts,
           [if(regexp_full_match(x, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'), try_strptime(x, '%Y-%m-%dT%H:%M:%SZ'), NULL)
            FOR x IN texts] AS times
    FROM ({{readable_payloads}})
)
SELECT payload_id AS request_id, coalesce(j ->> 'symbol', 'KAVRIX') AS symbol, coalesce(j ->> 'timeframe', '5m') AS timeframe,
       lower(coalesce(j ->> 'chart_selection', 'spot')) AS series, lower(j ->> 'trade_direction') AS direction,
       times[1] AS start_ts, times[2] AS end_ts, coalesce(mapped_rules, []) AS entry_rules, 1e5 AS initial_capital
FROM timed LEFT JOIN mapped USING (payload_id) WHERE rejected IS NOT TRUE AND list_count(times) = list_count(texts)
