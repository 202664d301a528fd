SELECT slug, purpose, rule_name, symbol, timeframe, series, count(*) FILTER (hit) AS hits,
       max(ts) FILTER (hit) AS last_hit_ts, arg_max(hit, ts) AS holds_now
FROM ({{template_hits}}) GROUP BY ALL
