WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS two FROM ({{correlated_pairs}})
), reach AS (
    SELECT symbol, symbol AS member FROM ohlc_bars WHERE timeframe = '5m' AND series = 'spot' AND close > 0
    UNION
    SELECT symbol, two FROM reach JOIN links ON one = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size, (SELECT count(*) FROM links WHERE one = symbol) AS links
FROM reach GROUP BY symbol
