WITH recent AS (
    SELECT *, (high + low + close) / 3 AS typical_price,
           list((high + low + close) / 3) OVER (PARTITION BY sid ORDER BY n ROWS 19 PRECEDING) AS prices
    FROM ({{numbered_bars}})
), centred AS (SELECT *, list_avg(prices) AS m FROM recent)
SELECT symbol, timeframe, series, ts, typical_price, if(n >= 20 AND d >= 1e-6, (typical_price - m) / (0.015 * d), NULL) AS cci
FROM (SELECT *, list_avg(list_transform(prices, lambda p: abs(p - m))) AS d FROM centred)
