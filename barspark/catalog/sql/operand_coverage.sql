WITH mentions AS (
    SELECT unnest([left_operand, right_operand]) AS text, [slug, purpose, rule_name] AS template, NULL AS request_id
    FROM ({{catalog_rules}})
    UNION ALL
    SELECT unnest([r.left_indicator, r.right_indicator]), NULL, request_id
    FROM (SELECT request_id, unnest(entry_rules || exit_rules) AS r FROM backtest_requests)
), counted AS (
    SELECT replace(lower(text), ' ', '_') AS operand, count(DISTINCT template) AS templates, count(DISTINCT request_id) AS requests
    FROM mentions WHERE text != '' GROUP BY operand
)
SELECT operand, operand IN {{known_operands}} AS known, templates, requests FROM counted
