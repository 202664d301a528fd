-- Whether a crossing's level was not yet passed at the previous bar's `last_gap`.
CASE WHEN operator NOT LIKE 'crosses%' THEN true
     WHEN last_gap IS NULL OR isnan(last_gap) THEN false
     WHEN operator = 'crosses_above' THEN last_gap < 1e-6 ELSE last_gap > -1e-6 END
