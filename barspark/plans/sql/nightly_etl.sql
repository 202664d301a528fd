WITH export AS ({{nightly_export}}), bars AS (
    SELECT symbol, timeframe, series, ts, high, low, close, true AS exported FROM export
    UNION ALL
    SELECT symbol, timeframe, series, ts, high, low, close, false
    FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM ohlc_bars WHERE timeframe = '5m')
    ANTI JOIN export USING (symbol, series, month)
)
SELECT * EXCLUDE (high, low) FROM ({{with_standard_indicators}})
