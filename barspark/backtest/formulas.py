"""Evaluate user-defined arithmetic formulas over the operands.

Formulas are untrusted input and are never executed as Spark SQL or Python. Each is validated
against an allowlist of tokens and evaluated as a sequence of array operations.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.backtest.rules import OPERAND_SLOTS, OPERANDS
from barspark.backtest.signals import build_run_days
from barspark.functions.columns import named_columns
from barspark.functions.compare import TOLERANCE
from barspark.schemas import RANGE_COLUMNS
from barspark.session import checkpoint

_NUMBER = r"[0-9]+\.?[0-9]*|\.[0-9]+"
_TOKEN = rf"{_NUMBER}|[a-z_][a-z_0-9]*|[^ ]"
_NEGATE = "unary -"
_PRECEDENCE = {"(": 0, "+": 1, "-": 1, "*": 2, "/": 2, _NEGATE: 3}


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(abs(divisor) < TOLERANCE, np.nan, divisor)


_BINARY_OPERATORS = {"+": np.add, "-": np.subtract, "*": np.multiply, "/": _safe_divide}


def to_postfix(formula: str) -> list[str] | None:
    """Convert the formula to postfix tokens with the shunting-yard algorithm, or return None if it is malformed."""
    postfix = []
    operator_stack = ["("]
    expects_operand = True
    for token in [*re.findall(_TOKEN, formula.lower()), ")"]:
        if not operator_stack:
            return None
        if expects_operand and token in ("(", "-"):
            operator_stack.append(_NEGATE if token == "-" else token)
        elif expects_operand and (
            token in OPERAND_SLOTS or re.fullmatch(_NUMBER, token)
        ):
            postfix.append(token)
            expects_operand = False
        elif not expects_operand and (token in _BINARY_OPERATORS or token == ")"):
            while _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 1):
                postfix.append(operator_stack.pop())
            if token == ")":
                operator_stack.pop()
            else:
                operator_stack.append(token)
                expects_operand = True
        else:
            return None
    return None if operator_stack else postfix


def evaluate(postfix: Sequence[str], operands: np.ndarray) -> np.ndarray:
    """Return the formula's value for each row of operands, or NaN where it is undefined."""
    stack = []
    for token in postfix:
        if token in _BINARY_OPERATORS:
            right = stack.pop()
            stack[-1] = _BINARY_OPERATORS[token](stack[-1], right)
        elif token == _NEGATE:
            stack[-1] = -stack[-1]
        elif token in OPERAND_SLOTS:
            stack.append(operands[:, OPERAND_SLOTS[token]])
        else:
            stack.append(np.full(len(operands), float(token)))
    return stack[0]


def _validate_formulas(formulas: pa.Array) -> pa.Array:
    encoded = formulas.dictionary_encode()
    is_valid = [
        to_postfix(formula) is not None for formula in encoded.dictionary.to_pylist()
    ]
    return pa.array(is_valid, pa.bool_()).take(encoded.indices)


def _values(formulas: pa.Array, *operands: pa.Array) -> pa.Array:
    """Evaluate a batch of bars with one vectorized pass per distinct formula."""
    encoded = formulas.dictionary_encode()
    codes = encoded.indices.to_numpy()
    matrix = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in operands]
    )
    rows_by_formula = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    values = np.empty(len(codes))
    with np.errstate(all="ignore"):
        for formula, rows in zip(encoded.dictionary.to_pylist(), rows_by_formula):
            values[rows] = evaluate(to_postfix(formula), matrix[rows])
    return pa.array(values, from_pandas=True)


def formula_signals(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request with a formula, validate it and summarize the in-range bars where it is positive."""
    formula_requests = requests.where("formula IS NOT NULL").select(
        "request_id", *RANGE_COLUMNS, "formula"
    )
    validated = checkpoint(
        formula_requests.withColumn(
            "valid", F.arrow_udf(_validate_formulas, "boolean")("formula")
        )
    )

    days = build_run_days(bars, validated.where("valid"), ["request_id"], also=OPERANDS)
    explode_expr = f"inline(arrays_zip(times, {', '.join(OPERANDS)})) AS (ts, {', '.join(OPERANDS)})"
    value = F.arrow_udf(_values, "double")("formula", *OPERANDS)
    positive_filter = f"FILTER (WHERE value >= {TOLERANCE})"
    counts = (
        days.rows.selectExpr("request_id", "formula", explode_expr)
        .withColumn("value", value)
        .groupBy("request_id")
        .agg(
            *named_columns(
                defined_bars="count(value)",
                signal_bars=f"count(*) {positive_filter}",
                first_signal_ts=f"min(ts) {positive_filter}",
                last_signal_ts=f"max(ts) {positive_filter}",
            )
        )
    )
    return validated.join(counts, "request_id", "left").selectExpr(
        "request_id",
        "valid",
        "IF(valid, coalesce(defined_bars, 0), NULL) AS defined_bars",
        "IF(valid, coalesce(signal_bars, 0), NULL) AS signal_bars",
        "first_signal_ts",
        "last_signal_ts",
    )
