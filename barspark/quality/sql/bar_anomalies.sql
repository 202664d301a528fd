WITH issues AS (
    SELECT symbol, timeframe, series, ts, unnest([
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'non_positive_price', NULL),
        if(high < open OR high < close OR high < low OR low > open OR low > close, 'bad_range', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(last_close > 0 AND abs(close - last_close) > 0.2 * last_close + 1e-6, 'jump', NULL)
    ]) AS issue, close, last_close AS previous_close
    FROM ({{numbered_bars}})
)
FROM issues WHERE issue IS NOT NULL
