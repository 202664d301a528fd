-- The rows of `requests` with their range, their operands and their status.
WITH ranged AS (
    SELECT *, if(start_ts IS NULL OR end_ts IS NULL, TIMESTAMP '2024-07-05', start_ts) AS range_start,
           if(start_ts IS NULL OR end_ts IS NULL, TIMESTAMP '2025-07-05', end_ts) AS range_end,
           list_sort(list_distinct([replace(lower(x), ' ', '_')
                                    FOR x IN flatten([[r.left_indicator, r.right_indicator] FOR r IN entry_rules])
                                    IF x != ''])) AS operands
    FROM requests
), checked AS (SELECT *, [x FOR x IN operands IF x NOT IN {{known_operands}}] AS unknown_operands FROM ranged)
SELECT *, CASE WHEN len([r FOR r IN entry_rules IF r.left_indicator != '' AND r.operator IN {{known_operators}}]) < len(entry_rules)
               THEN 'bad_rule'
               WHEN len(unknown_operands) > 0 THEN 'unknown_operand'
               WHEN range_end > range_start + INTERVAL 1825 DAY THEN 'range_too_long'
               WHEN NOT isfinite(initial_capital) OR initial_capital <= 0 THEN 'bad_capital'
               ELSE 'accepted' END AS status,
       if(len(entry_rules) > 0, entry_rules,
          [{left_indicator: 'close', operator: 'greater_than', right_value: NULL, right_indicator: 'ema_20', case_id: 1}]) AS rules
FROM checked
