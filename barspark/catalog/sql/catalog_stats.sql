SELECT category, count(*) AS indicators, count(*) FILTER (implementation_status = 'implemented') AS implemented,
       sum(rule_count)::BIGINT AS templates
FROM ({{catalog_seed}}) GROUP BY ROLLUP (category)
