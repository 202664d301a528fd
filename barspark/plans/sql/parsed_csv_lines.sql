-- Every CSV line with its fields, and whether it is good.
WITH split AS (
    SELECT *, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '(?s)^"(.*)"$', '\1')) AS f FROM csv_lines
), typed AS (
    SELECT line_id, file_name, f[1] AS symbol,
           CASE WHEN regexp_full_match(f[2], '\d{16}') THEN make_timestamp(try_cast(f[2] AS BIGINT))
                WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?')
                THEN try_cast(rtrim(f[2], 'Z') AS TIMESTAMP) END AS ts,
           list_transform(f[3:6], lambda x: if(regexp_full_match(x, '-?(\d+\.?\d*|\.\d+)'), try_cast(x AS DOUBLE), NULL)) AS p,
           if(regexp_full_match(f[7], '-?\d+'), try_cast(f[7] AS BIGINT), NULL) AS volume
    FROM split
)
SELECT line_id, file_name, symbol, ts, p[1] AS open, p[2] AS high, p[3] AS low, p[4] AS close, volume,
       symbol != '' AND ts IS NOT NULL AND volume IS NOT NULL AND list_count(p) = 4 AS good
FROM typed
