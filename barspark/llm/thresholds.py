"""Similarity thresholds as exact fractions, so rounding errors never drop a pair exactly at the threshold."""

from fractions import Fraction

import numpy as np


def threshold_to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def ceiling(counts: np.ndarray | int, ratio: Fraction) -> np.ndarray | int:
    """Return ``ceil(counts * ratio)`` using integer arithmetic."""
    return -(-counts * ratio.numerator // ratio.denominator)


def sql_ceiling(count_sql: str, ratio: Fraction) -> str:
    """Return the SQL equivalent of ``ceiling`` for the expression ``count_sql``."""
    return f"((({count_sql}) * {ratio.numerator}L + {ratio.denominator - 1}) div {ratio.denominator})"
