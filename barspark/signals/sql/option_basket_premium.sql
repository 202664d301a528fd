WITH totals AS (
    SELECT basket_id, ts, sum(coalesce(quantity, 1) * close) AS combined_premium,
           if(bool_or(delta IS NULL), NULL, sum(coalesce(quantity, 1) * delta)) AS basket_delta
    FROM ({{leg_bars}}) q WHERE kind = 'options' GROUP BY basket_id, ts
    HAVING count(*) = (SELECT count(*) FROM basket_legs l WHERE l.basket_id = q.basket_id AND l.kind = 'options')
)
SELECT *, if(count(*) OVER w = 20, avg(combined_premium) OVER w, NULL) AS premium_ma
FROM totals WINDOW w AS (PARTITION BY basket_id ORDER BY ts ROWS 19 PRECEDING)
