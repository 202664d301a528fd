WITH counted AS MATERIALIZED ({{numbered_bars}}), found AS MATERIALIZED (
    SELECT symbol, timeframe, series, ts, pattern, sid, n,
           if(regexp_matches(pattern, '^(bearish_|grave_stone|evening_star|dark_cloud|three_black)'), -1, 1) AS sign,
           CASE WHEN regexp_matches(pattern, 'star$|^three') THEN 3
                WHEN regexp_matches(pattern, 'engulfing|piercing|dark_cloud') THEN 2 ELSE 1 END AS width
    FROM (({{single_candle_patterns}}) UNION ALL ({{multi_candle_patterns}})) JOIN counted USING (symbol, timeframe, series, ts)
), stops AS MATERIALIZED (
    SELECT f.*, if(any_value(sign) > 0, min(low), max(high)) AS stop_price
    FROM found f JOIN counted b ON b.sid = f.sid AND b.n BETWEEN f.n - width + 1 AND f.n GROUP BY ALL
), breaches AS MATERIALIZED (
    SELECT s.*, min(b.n) FILTER (sign * close < sign * stop_price) AS breach
    FROM stops s JOIN counted b ON b.sid = s.sid AND b.n > s.n GROUP BY ALL
)
SELECT s.symbol, s.timeframe, s.series, s.ts, pattern, if(sign > 0, 'long', 'short') AS side, stop_price,
       min(b.ts) AS entry_time, entry.open AS entry_price, max(b.ts) AS end_time, breach IS NOT NULL AS stopped,
       count(*) AS bars_held, arg_max(sign * (b.close - entry.open), b.n) AS pnl, max(sign * (b.close - entry.open)) AS best_pnl
FROM breaches s JOIN counted entry ON entry.sid = s.sid AND entry.n = s.n + 1
JOIN counted b ON b.sid = s.sid AND b.n > s.n AND b.n <= coalesce(breach, b.n) GROUP BY ALL
