WITH RECURSIVE fills AS MATERIALIZED (
    SELECT b.*, provider, row_number() OVER (PARTITION BY provider, b.symbol ORDER BY b.fired_at, signal_id) AS n
    FROM ({{external_signal_bars}}) b JOIN ({{usable_signals}}) USING (signal_id)
    WHERE fill_ts IS NOT NULL AND provider IS NOT NULL
), walk AS (
    SELECT DISTINCT provider, symbol, 0::BIGINT AS n, NULL::BIGINT AS held, NULL::BIGINT AS closed FROM fills
    UNION ALL
    SELECT f.provider, f.symbol, f.n, if(kind = 'entry', coalesce(held, signal_id), NULL), if(kind = 'exit', held, NULL)
    FROM walk w JOIN fills f ON f.provider = w.provider AND f.symbol = w.symbol AND f.n = w.n + 1
)
SELECT e.signal_id AS entry_signal_id, x.signal_id AS exit_signal_id, x.provider, x.symbol,
       e.fill_ts AS entry_time, x.fill_ts AS exit_time, e.fill_price AS entry_price, x.fill_price AS exit_price,
       round(x.fill_price - e.fill_price, 2) AS pnl
FROM walk JOIN fills x USING (provider, symbol, n) JOIN fills e ON e.signal_id = closed
