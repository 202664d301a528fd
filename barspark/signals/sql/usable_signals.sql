SELECT DISTINCT signal_id, provider, symbol, lower(trim(kind, ' ')) AS kind, fired_at
FROM external_signals
WHERE symbol IS NOT NULL AND fired_at IS NOT NULL AND lower(trim(kind, ' ')) IN ('entry', 'exit')
