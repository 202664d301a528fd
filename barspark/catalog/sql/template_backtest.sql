WITH requests AS MATERIALIZED (
    SELECT row_number() OVER () AS request_id, slug, rule_name, segment, symbol, '5m' AS timeframe, 'spot' AS series,
           NULL::TIMESTAMP AS start_ts, NULL::TIMESTAMP AS end_ts, 1e5 AS initial_capital,
           [{left_indicator: left_operand, operator: operator, right_value: right_value, right_indicator: right_operand,
             case_id: 1}] AS entry_rules
    FROM ({{usable_templates}}), instruments WHERE purpose = 'entry_long'
)
SELECT slug, rule_name, segment, count(*) AS symbols, sum(s.total_trades)::BIGINT AS total_trades,
       coalesce(sum(s.win_rate * s.total_trades) / nullif(sum(s.total_trades), 0), 0) AS win_rate,
       avg(equity_return_pct) AS mean_return_pct, max(max_drawdown_pct) AS worst_drawdown_pct
FROM requests JOIN ({{summary_of_requests}}) s USING (request_id) WHERE bars > 0 GROUP BY slug, rule_name, segment
