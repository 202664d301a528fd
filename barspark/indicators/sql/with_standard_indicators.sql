-- The rows of `bars` with the twelve standard indicators, per symbol, timeframe and series.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, dense_rank() OVER (ORDER BY symbol, timeframe, series) AS sid,
           coalesce(close - lag(close) OVER w, 0) AS change,
           greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr,
           avg(close) OVER (w ROWS 19 PRECEDING) AS m20, avg(close) OVER (w ROWS 49 PRECEDING) AS m50,
           stddev_samp(close) OVER (w ROWS 19 PRECEDING) AS sd
    FROM bars WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
), means AS (
    SELECT sid, n, close AS e9, close AS e12, close AS e20, close AS e26, close AS e50, close AS e200,
           0e0 AS rise, 0e0 AS fall, tr AS atr, 0e0 AS signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n,
           e9 + (close - e9) * (2 / 10) / (1 - pow(8 / 10, b.n)),
           e12 + (close - e12) * (2 / 13) / (1 - pow(11 / 13, b.n)) AS fast,
           e20 + (close - e20) * (2 / 21) / (1 - pow(19 / 21, b.n)),
           e26 + (close - e26) * (2 / 27) / (1 - pow(25 / 27, b.n)) AS slow,
           e50 + (close - e50) * (2 / 51) / (1 - pow(49 / 51, b.n)),
           e200 + (close - e200) * (2 / 201) / (1 - pow(199 / 201, b.n)),
           rise * 13 / 14 + greatest(change, 0), fall * 13 / 14 + greatest(-change, 0),
           atr + (tr - atr) / 14 / (1 - pow(13 / 14, b.n)),
           signal + (fast - slow - signal) * 0.2 / (1 - pow(0.8, b.n))
    FROM means m JOIN numbered b ON b.sid = m.sid AND b.n = m.n + 1
)
SELECT numbered.* EXCLUDE (n, sid, change, tr, m20, m50, sd),
       e9 AS ema_9, e20 AS ema_20, e50 AS ema_50, e200 AS ema_200,
       if(n >= 20, m20, NULL) AS sma_20, if(n >= 50, m50, NULL) AS sma_50,
       CASE WHEN n = 1 THEN NULL WHEN rise + fall = 0 THEN 'NaN'::DOUBLE ELSE 100 * rise / (rise + fall) END AS rsi_14,
       atr AS atr_14, sma_20 + 2 * sd AS bb_upper_20, sma_20 - 2 * sd AS bb_lower_20,
       e12 - e26 AS macd_line, signal AS macd_signal
FROM numbered JOIN means USING (sid, n)
