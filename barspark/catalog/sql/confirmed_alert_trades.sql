WITH RECURSIVE measured AS (
    SELECT *, row_number() OVER w AS n, close - avwap AS over_avwap, close - avg(close) OVER (w ROWS 19 PRECEDING) AS over_sma
    FROM ({{alert_operands}}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), verdicts AS (
    -- For each strategy: whether to go long, to go short, to leave a long position, to stop it, and to leave a short one.
    SELECT symbol, timeframe, series, ts, close, n, MAP {
        'alert_with_trend': [external_signal = 1 AND n >= 20 AND over_sma >= 1e-6, false, external_signal_exit = 1, false, false],
        'signal_candle': [close - signal_candle_high >= 1e-6 AND bars_since_signal < 12, false, false, close - signal_candle_low <= -1e-6, false],
        'anchored_vwap': [over_avwap >= 1e-6 AND lag(over_avwap) OVER w < 1e-6, over_avwap <= -1e-6 AND lag(over_avwap) OVER w > -1e-6,
                          over_avwap <= -1e-6, false, over_avwap >= 1e-6]
    } AS by_strategy
    FROM measured WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), with_own_stop AS (SELECT 'signal_candle'),
{{trades_of_verdicts}}
