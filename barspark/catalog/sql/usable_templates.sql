FROM ({{catalog_rules}})
WHERE operator IN {{known_operators}} AND left_operand IN {{known_operands}} AND coalesce(right_operand, 'close') IN {{known_operands}}
