SELECT symbol, timeframe, coalesce(u, 0) AS upstream_rows, coalesce(o, 0) AS ohlc_rows, coalesce(i, 0) AS indicator_rows,
       coalesce(e, 0) AS extension_rows, symbol IN (SELECT symbol FROM instruments) AS listed
FROM (SELECT symbol, timeframe, count(*) AS u FROM upstream_bars GROUP BY ALL)
FULL JOIN (SELECT symbol, timeframe, count(*) AS o FROM ohlc_bars GROUP BY ALL) USING (symbol, timeframe)
FULL JOIN (SELECT symbol, timeframe, count(*) AS i FROM indicator_bars GROUP BY ALL) USING (symbol, timeframe)
FULL JOIN (SELECT symbol, timeframe, count(DISTINCT ts) AS e FROM extension_updates GROUP BY ALL) USING (symbol, timeframe)
WHERE symbol IS NOT NULL AND timeframe IS NOT NULL
