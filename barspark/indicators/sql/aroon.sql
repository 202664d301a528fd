SELECT symbol, timeframe, series, ts,
       if(n > 14, 100 * (15 - list_position(highs, list_max(highs))) / 14, NULL) AS aroon_up,
       if(n > 14, 100 * (15 - list_position(lows, list_min(lows))) / 14, NULL) AS aroon_down,
       aroon_up - aroon_down AS aroon_oscillator
FROM (SELECT *, list_reverse(list(high) OVER w) AS highs, list_reverse(list(low) OVER w) AS lows
      FROM ({{numbered_bars}}) WINDOW w AS (PARTITION BY sid ORDER BY n ROWS 14 PRECEDING))
