SELECT symbol, count(*) AS requests, count(DISTINCT (symbol, timeframe, series, range_start, range_end)) AS distinct_slices,
       100 * (1 - distinct_slices / requests) AS best_hit_rate
FROM ({{ranged_requests}}) GROUP BY ROLLUP (symbol)
