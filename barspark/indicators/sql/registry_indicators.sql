WITH RECURSIVE counted AS MATERIALIZED (
    SELECT *, coalesce(close - last_close, 0) AS change,
           if(n >= 100, avg(close) OVER (w ROWS 99 PRECEDING), NULL) AS mean,
           if(n >= 20, avg(close) OVER (w ROWS 19 PRECEDING) + 3 * stddev_samp(close) OVER (w ROWS 19 PRECEDING), NULL) AS upper,
           if(n >= 30, avg(close) OVER (w ROWS 29 PRECEDING) - 2 * stddev_samp(close) OVER (w ROWS 29 PRECEDING), NULL) AS lower
    FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n)
), means AS (
    SELECT sid, n, close AS e5, close AS e12, close AS e26, close AS e34, close AS e35,
           0e0 AS rise14, 0e0 AS move14, 0e0 AS rise21, 0e0 AS move21, tr AS atr, 0e0 AS signal
    FROM counted WHERE n = 1
    UNION ALL
    SELECT b.sid, b.n,
           e5 + (close - e5) * (2 / 6) / (1 - pow(4 / 6, b.n)),
           e12 + (close - e12) * (2 / 13) / (1 - pow(11 / 13, b.n)) AS fast,
           e26 + (close - e26) * (2 / 27) / (1 - pow(25 / 27, b.n)) AS slow,
           e34 + (close - e34) * (2 / 35) / (1 - pow(33 / 35, b.n)),
           e35 + (close - e35) * (2 / 36) / (1 - pow(34 / 36, b.n)),
           rise14 * 13 / 14 + greatest(change, 0), move14 * 13 / 14 + abs(change),
           rise21 * 20 / 21 + greatest(change, 0), move21 * 20 / 21 + abs(change),
           atr + (tr - atr) / 7 / (1 - pow(6 / 7, b.n)),
           signal + (fast - slow - signal) * (2 / 6) / (1 - pow(4 / 6, b.n))
    FROM means m JOIN counted b ON b.sid = m.sid AND b.n = m.n + 1
)
SELECT symbol, timeframe, series, ts, unnest([
    {indicator: 'current_close', params: '{}', indicator_value: close},
    ('rsi_14', '{"period":14}', CASE WHEN move14 > 0 THEN 100 * rise14 / move14 WHEN n > 1 THEN 'NaN'::DOUBLE END),
    ('rsi_14', '{"period":21}', CASE WHEN move21 > 0 THEN 100 * rise21 / move21 WHEN n > 1 THEN 'NaN'::DOUBLE END),
    ('ema_20', '{"span":34}', e34),
    ('sma_50', '{"window":100}', mean),
    ('atr_14', '{"period":7}', atr),
    ('bb_upper_20', '{"band":"upper","std":3,"window":20}', upper),
    ('bb_lower_20', '{"band":"lower","std":2,"window":30}', lower),
    ('macd_line', '{"component":"line","fast":5,"signal":9,"slow":35}', e5 - e35),
    ('macd_signal', '{"component":"signal","fast":12,"signal":5,"slow":26}', signal)
], recursive := true)
FROM counted JOIN means USING (sid, n)
