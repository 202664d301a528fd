WITH requests AS MATERIALIZED (FROM ({{payload_requests}}) WHERE series = 'spot'), steps AS MATERIALIZED (
    SELECT s.*, symbol, timeframe, if(direction = 'bearish', -1, 1) AS side, false AS told_to_leave
    FROM ({{signals_of_requests}}) s JOIN requests USING (request_id)
), trades AS MATERIALIZED (
    SELECT request_id AS payload_id, trade_no, symbol, timeframe, side, entry_time, exit_time, entry_price
    FROM ({{position_walk}}) WHERE exit_reason IS NOT NULL
), bought AS (
    SELECT t.*, series, close AS entry_premium, try_strptime('20' || series[3:8], '%Y%m%d') AS expiry,
           try_cast(series[10:] AS DOUBLE) AS strike
    FROM trades t JOIN ohlc_bars b ON b.symbol = t.symbol AND b.timeframe = t.timeframe AND ts = entry_time
    WHERE regexp_full_match(series, '[cp]_[0-9]{6}_[0-9]+') AND series[1] = if(side = 1, 'c', 'p')
      AND close > 0 AND expiry >= entry_time::DATE
    QUALIFY row_number() OVER (PARTITION BY payload_id, trade_no ORDER BY expiry, abs(strike - entry_price), strike, series) = 1
), sold AS (
    SELECT payload_id, trade_no, series AS option_series, entry_premium, max(ts) AS quote_time, arg_max(close, ts) AS exit_premium
    FROM bought JOIN ohlc_bars USING (symbol, timeframe, series) WHERE ts <= exit_time GROUP BY ALL
)
SELECT payload_id, trade_no, entry_time, exit_time, option_series, entry_premium, quote_time, exit_premium,
       round(exit_premium - entry_premium, 2) AS pnl
FROM trades LEFT JOIN sold USING (payload_id, trade_no)
