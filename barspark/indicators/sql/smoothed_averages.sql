WITH RECURSIVE b AS MATERIALIZED ({{numbered_bars}}), means AS (
    SELECT sid, n, close AS smma_20, close AS wilder_14 FROM b WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n, smma_20 + (close - smma_20) / 20, wilder_14 + (close - wilder_14) / 14
    FROM means m JOIN b ON b.sid = m.sid AND b.n = m.n + 1
)
SELECT symbol, timeframe, series, ts, smma_20, wilder_14 FROM b JOIN means USING (sid, n)
