"""SQL comparisons that treat values closer than ``TOLERANCE`` as equal.

Floating-point rounding can make an average of identical prices differ slightly from those prices.
Without a tolerance, that error would produce spurious signals and patterns.
"""

TOLERANCE = 1e-6


def above(left: str, right: str) -> str:
    return f"(({left}) - ({right}) >= {TOLERANCE})"


def below(left: str, right: str) -> str:
    return above(right, left)


def at_most(left: str, right: str) -> str:
    return f"(({left}) - ({right}) < {TOLERANCE})"


def at_least(left: str, right: str) -> str:
    return at_most(right, left)


def approx_equal(left: str, right: str) -> str:
    return f"(abs(({left}) - ({right})) < {TOLERANCE})"
