WITH slots AS (
    SELECT day + to_minutes(555 + 5 * k) AS ts, row_number() OVER (ORDER BY day, k) AS slot
    FROM (SELECT DISTINCT ts::DATE AS day FROM ohlc_bars), range(75) t(k)
), steps AS (
    SELECT symbol, series, slot, lead(slot) OVER (PARTITION BY symbol, series ORDER BY slot) AS next_slot
    FROM ohlc_bars JOIN slots USING (ts) WHERE timeframe = '5m'
)
SELECT symbol, series, a.ts AS gap_start, b.ts AS gap_end, b.slot - a.slot + 1 AS missing_bars
FROM steps s JOIN slots a ON a.slot = s.slot + 1 JOIN slots b ON b.slot = s.next_slot - 1 WHERE a.slot <= b.slot
