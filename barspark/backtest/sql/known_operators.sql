('equal', 'greater_than', 'less_than', 'greater_than_or_equal', 'less_than_or_equal', 'crosses_above', 'crosses_below')
