WITH steps AS MATERIALIZED (SELECT *, 1 AS side, false AS told_to_leave FROM ({{signals_of_requests}}))
FROM ({{position_walk}})
