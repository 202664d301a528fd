WITH RECURSIVE b AS MATERIALIZED (
    SELECT *, if(isnan(rsi_14), 50, rsi_14) AS r
    FROM ({{numbered_bars}}) JOIN ({{precompute_indicators}}) USING (symbol, timeframe, series, ts)
), steps AS (
    SELECT sid, n, r AS qqe, 0e0 AS once, 0e0 AS twice, NULL::INT AS direction, NULL::DOUBLE AS level FROM b WHERE n = 2
    UNION ALL
    SELECT b.sid, b.n, qqe + (r - qqe) / 3 / (1 - pow(2 / 3, b.n - 1)) AS q,
           once + (abs(q - qqe) - once) / 14 / (1 - pow(13 / 14, b.n - 2)) AS e1,
           twice + (e1 - twice) / 14 / (1 - pow(13 / 14, b.n - 2)) AS e2,
           CASE WHEN direction IS NULL OR direction = -1 AND q - level >= 1e-6 THEN 1
                WHEN direction = 1 AND level - q >= 1e-6 THEN -1 ELSE direction END AS d,
           CASE WHEN d IS DISTINCT FROM direction THEN q - d * 4.236 * e2
                WHEN d = 1 THEN greatest(level, q - 4.236 * e2) ELSE least(level, q + 4.236 * e2) END
    FROM steps s JOIN b ON b.sid = s.sid AND b.n = s.n + 1
)
SELECT symbol, timeframe, series, ts, qqe, level AS qqe_signal, direction FROM b LEFT JOIN steps USING (sid, n)
