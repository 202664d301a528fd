WITH referring AS (
    SELECT symbol, count(*) AS n FROM (SELECT symbol FROM upstream_bars UNION ALL SELECT symbol FROM extension_updates)
    WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, coalesce(segment, 'index') AS segment, description, coalesce(created_at, TIMESTAMP '2025-07-05') AS created_at,
       i.segment IS NULL AS inserted, coalesce(n, 0) AS referring_rows
FROM instruments i FULL JOIN referring USING (symbol)
