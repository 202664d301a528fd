WITH RECURSIVE b AS MATERIALIZED (
    SELECT symbol, close, close - lag(close) OVER w AS change, row_number() OVER w AS n
    FROM ({{csv_import}}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), walk AS (
    SELECT symbol, n, close AS e20, close AS e50, NULL::DOUBLE AS rise, NULL::DOUBLE AS fall, false AS signal, 0::BIGINT AS entries
    FROM b WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.n, e20 + (close - e20) * 2 / 21 AS e, e50 + (close - e50) * 2 / 51,
           coalesce((13 * rise + greatest(change, 0)) / 14, greatest(change, 0)) AS g,
           coalesce((13 * fall + greatest(-change, 0)) / 14, greatest(-change, 0)) AS l,
           close - e >= 1e-6 AND g + l > 0 AND 100 * g / (g + l) - 50 >= 1e-6 AS fires, entries + (fires AND NOT signal)::INT
    FROM walk w JOIN b ON b.symbol = w.symbol AND b.n = w.n + 1
)
SELECT symbol, n AS bars, entries, e20 AS last_ema_20, e50 AS last_ema_50,
       if(rise + fall = 0, 'NaN'::DOUBLE, 100 * rise / (rise + fall)) AS last_rsi_14
FROM walk QUALIFY n = max(n) OVER (PARTITION BY symbol)
