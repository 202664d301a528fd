WITH RECURSIVE wanted AS (
    SELECT *, operand[1:3] AS family, operand[5:]::INT AS period
    FROM (SELECT *, unnest(unknown_operands) AS operand FROM ({{ranged_requests}}))
    WHERE regexp_full_match(operand, '(ema|sma|rsi|atr)_[1-9]\d{0,3}') AND operand[5:] != '1'
), b AS MATERIALIZED (
    SELECT request_id, operand, family, period, ts, row_number() OVER w AS n,
           1 - if(family = 'ema', 2 / (period + 1), 1 / period) AS decay, close - lag(close) OVER w AS change,
           CASE family WHEN 'rsi' THEN greatest(change, 0)
                       WHEN 'atr' THEN greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w))
                       ELSE close END AS x,
           if(family = 'rsi', coalesce(abs(change), 0), 1) AS y, avg(close) OVER (w ROWS period - 1 PRECEDING) AS mean
    FROM wanted JOIN ohlc_bars USING (symbol, timeframe, series) WHERE ts >= range_start AND ts < range_end
    WINDOW w AS (PARTITION BY request_id, operand ORDER BY ts)
), sums AS (
    SELECT request_id, operand, n, x AS top, y AS bottom FROM b WHERE n = 1
    UNION ALL
    SELECT b.request_id, b.operand, b.n, top * decay + x, bottom * decay + y
    FROM sums s JOIN b ON b.request_id = s.request_id AND b.operand = s.operand AND b.n = s.n + 1
)
SELECT request_id, operand, ts,
       md5('{"' || CASE family WHEN 'ema' THEN 'span' WHEN 'sma' THEN 'window' ELSE 'period' END || '": ' || period || '}')[1:12] AS param_id,
       CASE WHEN family = 'sma' THEN if(n >= period, mean, NULL) WHEN family != 'rsi' THEN top / bottom
            WHEN bottom > 0 THEN 100 * top / bottom WHEN n > 1 THEN 'NaN'::DOUBLE END AS indicator_value
FROM b JOIN sums USING (request_id, operand, n)
