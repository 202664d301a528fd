SELECT request_id, operand, ts, origin, indicator_value
FROM ({{resolved_values}})
SEMI JOIN (SELECT request_id, unnest(if(entry_rules = [], ['ema_20'], operands)) AS operand FROM ({{ranged_requests}}))
USING (request_id, operand)
