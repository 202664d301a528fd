FROM ({{parsed_csv_lines}}) WHERE good QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol, ts)
