SELECT strategy, symbol AS basket_id, trade_no, side, entry_time, exit_time, entry_price, exit_price,
       100 * if(side = 'long', 1, -1) * (exit_price - entry_price) / entry_price AS pnl_pct, exit_reason
FROM (WITH RECURSIVE verdicts AS (
    -- For each strategy: whether to go long, to go short, to leave a long position, to stop it, and to leave a short one.
    SELECT basket_id AS symbol, '' AS timeframe, '' AS series, ts, ratio AS close,
           row_number() OVER (PARTITION BY basket_id ORDER BY ts) AS n, MAP {
        'ratio_reversion': [zscore + 2 <= -1e-6, zscore - 2 >= 1e-6, zscore >= 1e-6, false, zscore <= -1e-6]
    } AS by_strategy
    FROM ({{pair_ratio_zscore}})
), with_own_stop AS (SELECT '' WHERE false),
{{trades_of_verdicts}})
