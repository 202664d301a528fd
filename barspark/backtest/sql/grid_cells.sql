-- One request per grid, symbol and parameter set.
WITH by_symbol AS (
    SELECT *, unnest(symbols) AS symbol, generate_subscripts(symbols, 1)::INT AS symbol_no FROM grid_requests
), cells AS (SELECT *, unnest(range(1, greatest(len(param_grid), 1) + 1))::INT AS param_no FROM by_symbol)
SELECT row_number() OVER () AS request_id, grid_id, symbol_no, param_no, symbol, param_grid[param_no].label AS label,
       timeframe, 'spot' AS series, NULL::TIMESTAMP AS start_ts, NULL::TIMESTAMP AS end_ts, 1e5 AS initial_capital,
       if(len(param_grid[param_no].entry_rules) > 0, param_grid[param_no].entry_rules, entry_rules) AS entry_rules
FROM cells
