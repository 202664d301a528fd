-- Whether `operator` holds for the `gap` between a rule's left and right side.
CASE WHEN gap IS NULL OR isnan(gap) THEN false
     WHEN abs(gap) < 1e-6 THEN operator LIKE '%equal'
     WHEN gap > 0 THEN operator LIKE 'greater%' OR operator = 'crosses_above'
     ELSE operator LIKE 'less%' OR operator = 'crosses_below' END
