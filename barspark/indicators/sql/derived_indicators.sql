WITH bars AS (FROM ohlc_bars), standard AS (SELECT *, if(isnan(rsi_14), NULL, rsi_14) AS r FROM ({{with_standard_indicators}}))
SELECT symbol, timeframe, series, ts,
       if(count(r) OVER recent = 14, avg(r) OVER recent, NULL) AS moving_avg_rsi,
       if(count(*) OVER recent = 14, avg(atr_14) OVER recent, NULL) AS moving_avg_atr,
       macd_line - macd_signal AS macd_histogram, if(abs(sma_20) >= 1e-6, close / sma_20, NULL) AS price_ratio,
       lag(r) OVER w AS previous_rsi
FROM standard
WINDOW w AS (PARTITION BY symbol, timeframe, series ORDER BY ts),
       recent AS (PARTITION BY symbol, timeframe, series ORDER BY ts ROWS 13 PRECEDING)
