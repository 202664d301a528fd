FROM ({{current_upstream_bars}}) SEMI JOIN instruments USING (symbol)
