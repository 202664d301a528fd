WITH slugs AS (
    SELECT replace(lower(trim(display_name, ' ')), ' ', '_') AS name, arg_max(slug, entry_no) AS slug FROM catalog_entries GROUP BY 1
), lists AS (
    SELECT payload_id, 'entry' AS side, json_extract(j, '$.entry_rules[*]') AS rules FROM ({{readable_payloads}})
    UNION ALL
    SELECT payload_id, 'exit', json_extract(j, '$.exit_rules[*]') FROM ({{readable_payloads}})
), cleaned AS (
    SELECT *, [nullif(replace(lower(trim(json_extract_string(r, f), ' ')), ' ', '_'), '')
               FOR f IN ['parameter', 'condition', 'compare_parameter']] AS t
    FROM (SELECT payload_id, side, generate_subscripts(rules, 1)::INT AS case_id, unnest(rules) AS r FROM lists)
)
SELECT payload_id, side, case_id, coalesce(a.slug, t[1]) AS left_indicator,
       CASE WHEN t[2] IN {{known_operators}} THEN t[2]
            WHEN t[2] = 'eq' THEN 'equal' WHEN t[2] = 'gt' THEN 'greater_than' WHEN t[2] = 'lt' THEN 'less_than' END AS operator,
       coalesce(b.slug, t[3]) AS right_indicator, json_extract_string(r, 'value')::DOUBLE AS right_value,
       left_indicator IS NULL OR operator IS NULL AS rejected
FROM cleaned LEFT JOIN slugs a ON a.name = t[1] LEFT JOIN slugs b ON b.name = t[3]
