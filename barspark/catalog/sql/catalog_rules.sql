WITH listed AS (
    SELECT slug, entry_no, generate_subscripts(rules, 1)::INT AS priority, unnest(rules, recursive := true) FROM catalog_entries
), winners AS (
    FROM listed WHERE purpose IS NOT NULL AND rule_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slug, purpose, rule_name ORDER BY entry_no DESC, priority DESC) = 1
)
SELECT slug, purpose, rule_name, display_name, left_operand, operator, right_operand, right_value, logic_notes, priority,
       (row_number() OVER (PARTITION BY slug ORDER BY priority, purpose, rule_name))::INT AS rule_no
FROM winners JOIN (SELECT slug, arg_max(display_name, entry_no) AS display_name FROM catalog_entries GROUP BY slug) USING (slug)
