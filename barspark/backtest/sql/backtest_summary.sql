WITH requests AS (FROM backtest_requests) FROM ({{summary_of_requests}})
