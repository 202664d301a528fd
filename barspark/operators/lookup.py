"""Chooses the strategy for joining a narrow lookup table (one row per key) to a large, possibly skewed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.session import checkpoint_narrow

MAX_BROADCAST_ROWS = 500_000


def with_join_hint(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return ``rows`` with a broadcast hint if it is known to be small, otherwise with a sort-merge join hint.

    Spark's size estimate ignores exploded rows, so the rows are counted unless the upper bound ``at_most``
    is within the broadcast limit. They are checkpointed first, because adaptive query execution splits a skewed key
    only if the join shuffles both sides, and a side already aggregated on that key would not be shuffled.
    """
    if at_most is None or at_most > MAX_BROADCAST_ROWS:
        rows = checkpoint_narrow(rows)
        at_most = rows.count()
    return broadcast_if_small(rows, at_most)


def broadcast_if_small(rows: DataFrame, entries: int) -> DataFrame:
    """Like ``with_join_hint`` for rows containing arrays; ``entries`` is an upper bound on the total element count."""
    return F.broadcast(rows) if entries <= MAX_BROADCAST_ROWS else rows.hint("merge")
