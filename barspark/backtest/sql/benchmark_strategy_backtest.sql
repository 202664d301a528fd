WITH requests AS MATERIALIZED (
    SELECT row_number() OVER () AS request_id, *, NULL::TIMESTAMP AS start_ts, NULL::TIMESTAMP AS end_ts,
           1e5 AS initial_capital,
           [{left_indicator: 'close', operator: 'greater_than', right_value: NULL, right_indicator: 'ema_20', case_id: 1},
            {left_indicator: 'rsi_14', operator: 'greater_than', right_value: 5e1, right_indicator: NULL, case_id: 1}
           ] AS entry_rules
    FROM (SELECT DISTINCT symbol, timeframe, series FROM ohlc_bars)
)
SELECT symbol, timeframe, series, s.* EXCLUDE (request_id, symbol, timeframe)
FROM requests JOIN ({{summary_of_requests}}) s USING (request_id, symbol, timeframe)
