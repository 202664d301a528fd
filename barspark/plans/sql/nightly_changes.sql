-- No stored bar has a feed row's id yet, so every exported month is a changed one.
WITH exported AS (
    SELECT symbol, timeframe, series, date_trunc('month', ts)::TIMESTAMP AS first_day, count(*) AS new_bars
    FROM ({{nightly_export}}) GROUP BY ALL
), stored AS (
    SELECT symbol, timeframe, series, date_trunc('month', ts)::TIMESTAMP AS first_day, count(*) AS old_bars
    FROM ohlc_bars GROUP BY ALL
), months AS (
    SELECT *, min(first_day) FILTER (new_bars > 0) OVER (PARTITION BY symbol, timeframe, series) AS since
    FROM exported FULL JOIN stored USING (symbol, timeframe, series, first_day)
)
SELECT symbol, timeframe, series, since, count(new_bars) AS changed_months,
       sum(new_bars - coalesce(old_bars, 0))::BIGINT AS bars_gained, sum(coalesce(new_bars, old_bars))::BIGINT AS outdated_bars
FROM months WHERE first_day >= since GROUP BY ALL
