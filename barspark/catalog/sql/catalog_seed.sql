SELECT slug, display_name, category, indicator_type, description, coalesce(default_params, '{}') AS default_params,
       coalesce(precompute, false) AS precompute, coalesce(implementation_status, 'planned') AS implementation_status,
       entry_no AS sort_order, (SELECT count(*) FROM ({{catalog_rules}}) r WHERE r.slug = e.slug) AS rule_count
FROM catalog_entries e QUALIFY entry_no = max(entry_no) OVER (PARTITION BY slug)
