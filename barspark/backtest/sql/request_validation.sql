SELECT request_id, status, range_start, range_end, unknown_operands FROM ({{ranged_requests}})
