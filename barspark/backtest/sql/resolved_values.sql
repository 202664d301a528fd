-- Each accepted request's bars with one row per standard indicator, stored or computed over the range.
WITH runs AS (
    SELECT *, series = 'spot' AND EXISTS (
        FROM indicator_bars i
        WHERE i.symbol = q.symbol AND i.timeframe = q.timeframe AND i.ts >= range_start AND i.ts < range_end
    ) AS is_stored
    FROM ({{ranged_requests}}) q WHERE status = 'accepted'
), in_range AS (
    SELECT request_id, is_stored, symbol, timeframe, request_id::VARCHAR AS series, ts, open, high, low, close
    FROM runs JOIN ohlc_bars USING (symbol, timeframe, series) WHERE ts >= range_start AND ts < range_end
), bars AS (FROM in_range WHERE NOT is_stored), wide AS (
    FROM ({{with_standard_indicators}})
    UNION ALL BY NAME
    FROM in_range LEFT JOIN indicator_bars USING (symbol, timeframe, ts) WHERE is_stored
), long AS (
    FROM wide UNPIVOT INCLUDE NULLS (x FOR operand IN (COLUMNS('^(ema|sma|rsi|atr|bb|macd)_.*')))
)
SELECT request_id, operand, ts, open, high, low, close, if(is_stored, 'stored', 'computed') AS origin,
       if(is_stored, coalesce(last_value(x IGNORE NULLS) OVER w, 0), x) AS indicator_value
FROM long WINDOW w AS (PARTITION BY request_id, operand ORDER BY ts)
