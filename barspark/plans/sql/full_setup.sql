WITH imported AS ({{csv_seed_store}}), indicator_keys AS (
    SELECT symbol, ts FROM imported UNION SELECT symbol, ts FROM indicator_bars WHERE timeframe = '5m'
)
SELECT symbol, count(*) AS imported_bars, list_sort(list(DISTINCT month)) AS months, min(ts) AS min_ts, max(ts) AS max_ts,
       (SELECT count(*) FROM ohlc_bars o WHERE o.symbol = i.symbol AND o.timeframe = '5m') AS legacy_deleted,
       (SELECT count(*) FROM indicator_keys k WHERE k.symbol = i.symbol) AS indicator_rows,
       last(ema_20 ORDER BY ts) AS last_ema_20, last(rsi_14 ORDER BY ts) AS last_rsi_14,
       last(macd_line ORDER BY ts) AS last_macd_line
FROM imported i GROUP BY symbol
