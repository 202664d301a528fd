import ast
import math
import operator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barspark.backtest.formulas import evaluate, to_postfix
from barspark.backtest.queries import formula_signals
from barspark.backtest.rules import OPERAND_SLOTS, OPERANDS

FORMULA_FRAGMENTS = [
    "close",
    "EMA_20",
    "2",
    "0.5",
    "0",
    "+",
    "-",
    "*",
    "/",
    "(",
    ")",
    "2 -",
    "low /",
]
ARITHMETIC = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: lambda left, right: math.nan if abs(right) < 1e-6 else left / right,
}


def evaluate_with_python_ast(formula, operands):
    """Evaluate the formula using Python's parser, returning None if it is not plain arithmetic."""

    def evaluate_node(node):
        match node:
            case ast.BinOp(left, op, right):
                return ARITHMETIC[type(op)](evaluate_node(left), evaluate_node(right))
            case ast.UnaryOp(ast.USub(), operand):
                return -evaluate_node(operand)
            case ast.Name(name):
                return math.nan if operands[name] is None else operands[name]
            case ast.Constant(int(number) | float(number)):
                return float(number)
        raise KeyError(node)

    try:
        return evaluate_node(ast.parse(formula.lower().strip(), mode="eval").body)
    except (SyntaxError, KeyError):
        return None


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FORMULA_FRAGMENTS), max_size=9))
def test_formula_parsing_and_evaluation_match_python(tokens):
    formula = " ".join(tokens)
    row = np.arange(1.0, len(OPERANDS) + 1)
    expected = evaluate_with_python_ast(
        formula, {name: row[slot] for name, slot in OPERAND_SLOTS.items()}
    )
    postfix = to_postfix(formula)
    assert (postfix is None) == (expected is None)
    if postfix:
        np.testing.assert_equal(evaluate(postfix, row[None, :]), [expected])


# The injection payloads are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        "1e5",
        "2close",
        "close\n",
        "max(open, close)",
        "close)+(open",
        "1;DROP TABLE t",
        "__import__('os')",
        "1 /* */",
        "٣",
    ],
)
def test_text_outside_the_grammar_is_rejected(text):
    assert to_postfix(text) is None


def test_deep_nesting_does_not_hit_recursion_limit():
    assert to_postfix("(" * 5000 + "close" + ")" * 5000) == ["close"]
