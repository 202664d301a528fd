WITH triples AS (
    SELECT symbol, timeframe, series, ts, open AS co, close AS cc, lag(open) OVER w AS bo, lag(close) OVER w AS bc,
           lag(open, 2) OVER w AS ao, lag(close, 2) OVER w AS ac, lag(high - low, 2) OVER w AS a_range, 1e-6 AS e
    FROM ohlc_bars WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts)
), sized AS (
    SELECT *, abs(cc - co) - abs(bc - bo) >= e AS larger,
           abs(ac - ao) > 0.5 * a_range - e AND abs(bc - bo) < 0.3 * abs(ac - ao) + e AS star,
           (ao + ac) / 2 AS am, (bo + bc) / 2 AS bm
    FROM triples
), found AS (
    SELECT symbol, timeframe, series, ts, unnest([
        if(bo - bc >= e AND cc - co >= e AND co < bc + e AND cc > bo - e AND larger, 'bullish_engulfing', NULL),
        if(bc - bo >= e AND co - cc >= e AND co > bc - e AND cc < bo + e AND larger, 'bearish_engulfing', NULL),
        if(least(bo - bc, bc - co, cc - bm, bo - cc) >= e, 'piercing_line', NULL),
        if(least(bc - bo, co - bc, bm - cc, cc - bo) >= e, 'dark_cloud_cover', NULL),
        if(star AND ao - ac >= e AND bm < ac + e AND cc - co >= e AND cc - am >= e, 'morning_star', NULL),
        if(star AND ac - ao >= e AND bm > ac - e AND co - cc >= e AND am - cc >= e, 'evening_star', NULL),
        if(ac - ao >= e AND least(bc - bo, cc - co, bo - ao, co - bo, bc - ac, cc - bc) >= e, 'three_white_soldiers', NULL),
        if(ao - ac >= e AND least(bo - bc, co - cc, ao - bo, bo - co, ac - bc, bc - cc) >= e, 'three_black_crows', NULL)
    ]) AS pattern FROM sized
)
FROM found WHERE pattern IS NOT NULL
