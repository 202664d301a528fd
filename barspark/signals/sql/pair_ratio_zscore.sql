WITH quotes AS (
    FROM ({{leg_bars}}) WHERE kind = 'pair' AND close > 0
    AND basket_id IN (SELECT basket_id FROM basket_legs WHERE kind = 'pair' GROUP BY basket_id HAVING count(*) = 2)
), ratios AS (
    SELECT basket_id, ts, a.close / b.close AS ratio FROM quotes a JOIN quotes b USING (basket_id, ts) WHERE a.leg_id < b.leg_id
)
SELECT *, if(count(*) OVER w = 20 AND stddev_samp(ratio) OVER w >= 1e-7 * avg(ratio) OVER w,
             (ratio - avg(ratio) OVER w) / stddev_samp(ratio) OVER w, NULL) AS zscore,
       CASE WHEN zscore < -2 THEN 'long' WHEN zscore > 2 THEN 'short' END AS signal
FROM ratios WINDOW w AS (PARTITION BY basket_id ORDER BY ts ROWS 19 PRECEDING)
