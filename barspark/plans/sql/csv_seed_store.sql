WITH bars AS (SELECT symbol, ts, * EXCLUDE (symbol, ts), 'spot' AS series FROM ({{csv_import}}))
SELECT * EXCLUDE (series) FROM ({{with_standard_indicators}})
