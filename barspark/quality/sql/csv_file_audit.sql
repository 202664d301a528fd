WITH lines AS (SELECT *, good AND line_id NOT IN (SELECT line_id FROM ({{csv_minutes}})) AS superseded FROM ({{parsed_csv_lines}}))
SELECT file_name, count(*) AS total_lines, count(*) FILTER (good) AS good_lines,
       count(*) FILTER (NOT good AND symbol = 'symbol') AS header_lines,
       count(*) FILTER (NOT good AND symbol != 'symbol') AS bad_lines, count(*) FILTER (superseded) AS superseded_lines,
       min(ts) FILTER (good) AS span_start, max(ts) FILTER (good) + INTERVAL 1 MINUTE AS span_end
FROM lines GROUP BY file_name
