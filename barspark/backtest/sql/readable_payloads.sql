WITH objects AS (
    SELECT payload_id, if(json_valid(body), body, NULL)::JSON AS j FROM builder_payloads
)
FROM objects WHERE json_type(j) = 'OBJECT'
AND [f FOR f IN ['name', 'symbol', 'timeframe', 'chart_selection', 'trade_direction', 'start', 'end']
     IF json_type(j, f) NOT IN ('VARCHAR', 'NULL')] = []
AND [f FOR f IN ['entry_rules', 'exit_rules'] IF json_type(j, f) NOT IN ('ARRAY', 'NULL')] = []
AND [r FOR r IN json_extract(j, '$.entry_rules[*]') || json_extract(j, '$.exit_rules[*]')
     IF json_type(r) != 'OBJECT' OR json_type(r, 'value') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
     OR json_type(r, 'parameter') NOT IN ('VARCHAR', 'NULL') OR json_type(r, 'condition') NOT IN ('VARCHAR', 'NULL')
     OR json_type(r, 'compare_parameter') NOT IN ('VARCHAR', 'NULL')] = []
