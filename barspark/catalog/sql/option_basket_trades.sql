SELECT strategy, symbol AS basket_id, trade_no, side, entry_time, exit_time, entry_price, exit_price, pnl,
       100 * if(side = 'long', 1, -1) * (exit_price - entry_price) / entry_price AS pnl_pct, exit_reason
FROM (WITH RECURSIVE verdicts AS (
    -- For each strategy: whether to go long, to go short, to leave a long position, to stop it, and to leave a short one.
    SELECT basket_id AS symbol, '' AS timeframe, '' AS series, ts, round(combined_premium, 6) AS close,
           row_number() OVER (PARTITION BY basket_id ORDER BY ts) AS n, MAP {
        'premium_expansion': [combined_premium - premium_ma >= 1e-6, false, combined_premium - premium_ma <= -1e-6, false, false],
        'delta_bias': [basket_delta >= 1e-6, basket_delta <= -1e-6, false, false, false]
    } AS by_strategy
    FROM ({{option_basket_premium}})
), with_own_stop AS (SELECT '' WHERE false),
{{trades_of_verdicts}})
