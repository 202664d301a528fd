WITH shapes AS (
    SELECT *, high - low AS r, abs(close - open) AS body, high - greatest(open, close) AS up, least(open, close) - low AS down,
           body < 0.1 * r + 1e-6 AS doji, if(close > open, 'bullish_', 'bearish_') AS mood
    FROM ohlc_bars WHERE high - low >= 1e-6
), found AS (
    SELECT symbol, timeframe, series, ts, unnest([
        if(doji, 'doji', NULL),
        if(doji AND up < 0.1 * r + 1e-6, 'dragon_fly_doji', NULL),
        if(doji AND down < 0.1 * r + 1e-6, 'grave_stone_doji', NULL),
        if(doji AND up > 0.3 * r - 1e-6 AND down > 0.3 * r - 1e-6, 'long_legged_doji', NULL),
        if(NOT doji AND down > 2 * body - 1e-6 AND up < 0.1 * r + 1e-6, mood || 'hammer', NULL),
        if(NOT doji AND up > 2 * body - 1e-6 AND down < 0.1 * r + 1e-6, mood || 'inverted_hammer', NULL),
        if(NOT doji AND body > 0.9 * r - 1e-6, mood || 'marubozu', NULL),
        if(NOT doji AND body < 0.3 * r + 1e-6 AND up > body - 1e-6 AND down > body - 1e-6, mood || 'spinning_top', NULL)
    ]) AS pattern FROM shapes
)
FROM found WHERE pattern IS NOT NULL
