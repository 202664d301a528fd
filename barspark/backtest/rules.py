"""Validates, binds and evaluates rules of the form ``left OPERATOR right``.

Binding converts a rule to a canonical string, such as ``rsi_14 less_than 30.0``, so that equivalent
rules compare equal and can be deduplicated. Each operator maps to the interval in which ``left - right``
must lie. If either side is missing, the difference lies in no interval.
"""

import math
from collections.abc import Collection, Sequence

import numpy as np

from barspark.functions.compare import TOLERANCE
from barspark.functions.recurrences import lag_values
from barspark.indicators import operands
from barspark.operators.kernels import Columns
from barspark.schemas import PRICES, RULES_TYPE, STANDARD_INDICATORS

# The operands stored in every indicator file.
OPERANDS = [*PRICES, *STANDARD_INDICATORS]
OPERAND_SLOTS = {
    **{name: slot for slot, name in enumerate(OPERANDS)},
    "current_close": OPERANDS.index("close"),
}

# Each rule result is encoded in two bits: 0 if either side is missing, otherwise one of these.
_INSIDE, _OUTSIDE = 1, 2

# An integer column containing nulls is converted to NumPy doubles, which have 53 bits of precision.
MAX_VERDICTS = 26

_JUST_BELOW_TOLERANCE = math.nextafter(TOLERANCE, 0)
_OPERATOR_INTERVALS = {
    "equal": (-_JUST_BELOW_TOLERANCE, _JUST_BELOW_TOLERANCE),
    "greater_than": (TOLERANCE, math.inf),
    "less_than": (-math.inf, -TOLERANCE),
    "greater_than_or_equal": (-_JUST_BELOW_TOLERANCE, math.inf),
    "less_than_or_equal": (-math.inf, _JUST_BELOW_TOLERANCE),
    "crosses_above": (TOLERANCE, math.inf),
    "crosses_below": (-math.inf, -TOLERANCE),
}
_CROSSOVER_TO_COMPARISON = {
    "crosses_above": "greater_than",
    "crosses_below": "less_than",
}

_CLOSE_ABOVE_EMA_RULE = "struct('close', 'greater_than', NULL, 'ema_20', 1)"
_DEFAULT_RULES = f"CAST(array({_CLOSE_ABOVE_EMA_RULE}) AS {RULES_TYPE})"
BENCHMARK_RULES = f"CAST(array({_CLOSE_ABOVE_EMA_RULE}, struct('rsi_14', 'greater_than', 50, NULL, 1)) AS {RULES_TYPE})"


def normalize_operand_name(text: str) -> str:
    """Return a SQL expression for an operand's canonical name, or null if the text is empty."""
    return f"nullif(replace(lower({text}), ' ', '_'), '')"


def is_known_operand(name: str, extra_operands: Collection[str] = ()) -> str:
    """Return a SQL predicate for whether ``name`` is a registered operand or in ``extra_operands``."""
    return f"coalesce({name} IN {(*operands.OPERANDS, *extra_operands)}, false)"


def is_operator(name: str) -> str:
    return f"coalesce({name} IN {tuple(_OPERATOR_INTERVALS)}, false)"


def operands_of(rules: str) -> str:
    """Return a SQL expression for the sorted, distinct operand names in a rule list."""
    names = f"transform(concat({rules}.left_indicator, {rules}.right_indicator), text -> {normalize_operand_name('text')})"
    return f"sort_array(array_distinct(array_compact({names})))"


def unknown_operands_of(rules: str, extra_operands: Collection[str] = ()) -> str:
    return f"filter({operands_of(rules)}, name -> NOT {is_known_operand('name', extra_operands)})"


def has_invalid_rule(rules: str) -> str:
    """Return a SQL predicate for whether any rule lacks a left operand or a valid operator."""
    return f"exists({rules}, rule -> coalesce(rule.left_indicator, '') = '' OR NOT {is_operator('rule.operator')})"


def rules_or_default(rules: str) -> str:
    """Return a SQL expression for the rule list, defaulting to ``close greater_than ema_20`` if it is empty."""
    return f"IF(size({rules}) > 0, {rules}, {_DEFAULT_RULES})"


def bind_rule(
    left: str, operator: str, right: str, value: str, crossings: bool = False
) -> str:
    """Return a SQL expression for a validated rule's canonical form. The right side is ``right``, else ``value``, else 0.

    Crossovers become plain comparisons unless ``crossings`` is set, in which case they also require the
    comparison to be false on the previous bar.
    """
    if not crossings:
        cases = " ".join(
            f"WHEN '{crossover}' THEN '{comparison}'"
            for crossover, comparison in _CROSSOVER_TO_COMPARISON.items()
        )
        operator = f"CASE {operator} {cases} ELSE {operator} END"
    return f"concat_ws(' ', {left}, {operator}, coalesce({right}, string(coalesce({value}, 0D))))"


def bind_rules(rules: str, crossings: bool = False) -> str:
    """Return a SQL expression that binds every rule in a request's rule list."""
    left = normalize_operand_name("rule.left_indicator")
    right = normalize_operand_name("rule.right_indicator")
    return f"transform({rules}, rule -> {bind_rule(left, 'rule.operator', right, 'rule.right_value', crossings)})"


def get_rule_sides(rule: str) -> tuple[str, str]:
    """Return SQL expressions for a bound rule's left and right operands; the right is null for a constant."""
    return (
        f"substring_index({rule}, ' ', 1)",
        f"nullif(regexp_extract({rule}, ' ([a-z][^ ]*)$'), '')",
    )


def collect_bound_operands(rules: Collection[str]) -> set[str]:
    """Return the operands referenced by the bound rules."""
    return {side for rule in rules for side in rule.split()[::2] if side[0].islower()}


def holds(rule: str, values: Columns, state: dict) -> np.ndarray:
    """Evaluate a bound rule on the next chunk of a series, returning one boolean per bar."""
    left, operator, right = rule.split()
    diffs = values[left] - (values[right] if right in values else float(right))
    lower, upper = _OPERATOR_INTERVALS[operator]
    in_interval = (lower <= diffs) & (diffs <= upper)
    if operator not in _CROSSOVER_TO_COMPARISON:
        return in_interval
    prev_diffs = lag_values(diffs, state, rule)
    return in_interval & ((prev_diffs < lower) | (prev_diffs > upper))


def rule_results_bitmask(rules: Sequence[str]) -> str:
    """Return a SQL bitmask encoding whether each bound rule's ``left - right`` is in its operator's interval.

    All operands must be columns of the bar.
    """
    terms = []
    for rule_idx, rule in enumerate(rules):
        left, operator, right = rule.split()
        lower, upper = _OPERATOR_INTERVALS[operator]
        right_expr = (
            f"`{right}`" if right in collect_bound_operands([rule]) else f"'{right}'"
        )
        in_interval = f"nanvl(double(`{left}`) - double({right_expr}), NULL) BETWEEN double('{lower}') AND double('{upper}')"
        terms.append(
            f"shiftleft(coalesce({_OUTSIDE} - bigint({in_interval}), 0L), {2 * rule_idx})"
        )
    return " | ".join(terms)


def evaluate_rule_from_bitmask(
    rule: str, rule_idx: int, bitmasks: np.ndarray, state: dict
) -> np.ndarray:
    """Like ``holds``, but decode the result at ``rule_idx`` from each bar's ``rule_results_bitmask``."""
    result_codes = (bitmasks.astype(np.int64) >> 2 * rule_idx) & 3
    if rule.split()[1] not in _CROSSOVER_TO_COMPARISON:
        return result_codes == _INSIDE
    return (result_codes == _INSIDE) & (
        lag_values(result_codes.astype(float), state, rule) == _OUTSIDE
    )
