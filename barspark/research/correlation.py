"""Finds symbols with highly correlated hourly returns.

Each pair is correlated over its overlapping hours only, so per-symbol sketches cannot prune
candidates and an exact result must evaluate every overlapping pair. To avoid materializing those
pairs as rows, symbols active in the same period are grouped into blocks of bounded size. Each task
processes a tile (two blocks with enough overlapping hours), computes all pairwise sums with a few
matrix multiplications, and emits only the pairs that meet the thresholds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barspark.functions.clock import date_of
from barspark.functions.columns import named_columns
from barspark.operators.components import connected_components
from barspark.operators.lookup import with_join_hint
from barspark.session import checkpoint

BLOCK_SYMBOLS = 1000
BLOCK_POINTS = 2_000_000

_HOURS_PER_WEEK = 168

# Matrices are built in batches of this many hours and include only the symbols active in the batch.
_HOURS_PER_BATCH = 256

# Returns with a variance this small relative to their mean square are constant up to rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


def hourly_returns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's return (``change``) per clock hour, skipping hours with no bar in the previous hour."""
    hour_window = "OVER (PARTITION BY symbol ORDER BY hour)"
    return_expr = f"IF(lag(hour) {hour_window} = hour - 1, close / lag(close) {hour_window} - 1, NULL)"
    return (
        bars.groupBy(
            "symbol", *named_columns(hour=f"unix_date({date_of()}) * 24 + hour(ts)")
        )
        .agg(*named_columns(close="max_by(close, ts)"))
        .selectExpr("symbol", "hour", f"{return_expr} AS change")
        .dropna()
    )


def correlated_pairs(
    bars: DataFrame,
    min_correlation: float = 0.85,
    min_common_hours: int = 18,
    block_symbols: int = BLOCK_SYMBOLS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return highly correlated symbol pairs. ``bars`` must contain one series per symbol, with positive prices."""

    def correlate_tile(tile: pa.Table) -> pa.Table:
        return _correlate_blocks(tile, min_correlation, min_common_hours)

    return (
        build_history_tiles(bars, min_common_hours, block_symbols, block_points)
        .groupBy("left_block", "right_block")
        .applyInArrow(
            correlate_tile,
            "one STRING, two STRING, common_hours BIGINT, correlation DOUBLE",
        )
        .selectExpr(
            "least(one, two) AS symbol_a",
            "greatest(one, two) AS symbol_b",
            "common_hours",
            "correlation",
        )
    )


def build_history_tiles(
    bars: DataFrame, min_common_hours: int, block_symbols: int, block_points: int
) -> DataFrame:
    """Replicate each symbol's ``history`` for every block that overlaps its own, trimmed to the overlapping range."""
    histories = checkpoint(
        hourly_returns(bars)
        .groupBy("symbol")
        .agg(
            *named_columns(
                history="collect_list(struct(hour, change))",
                period=f"struct(min(hour) DIV {_HOURS_PER_WEEK}, max(hour) DIV {_HOURS_PER_WEEK})",
                load=f"greatest(count(*) / {block_points}, 1D / {block_symbols})",
            )
        )
        .where(f"size(history) >= {min_common_hours}")
    )
    # Periods are (first week, last week) pairs, so cardinality is low. Symbols are assigned to blocks in period order.
    periods = histories.groupBy("period").agg(*named_columns(blocks="sum(load)"))
    periods = periods.selectExpr(
        "*", "sum(blocks) OVER (ORDER BY period) - blocks AS first_block"
    )
    block_expr = "floor(first_block + blocks * pmod(xxhash64(symbol), 1000000) / 1000000) AS block"
    block_histories = histories.join(with_join_hint(periods), "period").selectExpr(
        "symbol", "history", block_expr
    )
    return (
        block_histories.join(
            with_join_hint(
                _find_overlapping_block_pairs(block_histories, min_common_hours)
            ),
            "block",
        )
        .selectExpr(
            "symbol",
            "filter(history, point -> point.hour >> 6 BETWEEN first_word AND last_word) AS history",
            "block",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
        )
        .where(f"size(history) >= {min_common_hours}")
    )


def _find_overlapping_block_pairs(
    block_histories: DataFrame, min_common_hours: int
) -> DataFrame:
    """Return block pairs sharing at least ``min_common_hours``. Hours are encoded as bitmaps of 64-bit words."""
    hours = block_histories.selectExpr("block", "explode(history.hour) AS hour")
    bitmaps = hours.groupBy("block", *named_columns(word="hour >> 6")).agg(
        *named_columns(hours="bit_or(1L << (hour & 63))")
    )
    return (
        bitmaps.join(bitmaps.toDF("other", "word", "other_hours"), "word")
        .groupBy("block", "other")
        .agg(
            *named_columns(
                shared="sum(bit_count(hours & other_hours))",
                first_word="min(word)",
                last_word="max(word)",
            )
        )
        .where(f"shared >= {min_common_hours}")
    )


def assign_correlation_groups(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each symbol's connected component (labelled by its minimum symbol), component size and node degree."""
    edges = checkpoint(pairs.selectExpr("symbol_a AS a", "symbol_b AS b"))
    labels = checkpoint(
        connected_components(bars.selectExpr("symbol AS node").distinct(), edges)
    )
    groups = labels.groupBy("component").agg(
        *named_columns(group_symbol="min(node)", group_size="count(*)")
    )
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    return (
        labels.join(with_join_hint(groups, at_most=labels.count()), "component")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS symbol",
            "group_symbol",
            "group_size",
            "coalesce(count, 0) AS links",
        )
    )


def _correlate_blocks(
    tile: pa.Table, min_correlation: float, min_common_hours: int
) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side]))
        for side in ("left_block", "right_block")
    )
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _compute_pairwise_sums(left, right)
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    is_valid = (
        (n >= min_common_hours)
        & (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * sum_xx)
        & (scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * sum_yy)
    )
    correlation = (n * sum_xy - sum_x * sum_y) / np.sqrt(
        np.where(is_valid, scaled_var_x * scaled_var_y, np.nan)
    )
    is_correlated = correlation >= min_correlation
    i, j = np.nonzero(
        np.triu(is_correlated, 1)
        if tile["left_block"][0] == tile["right_block"][0]
        else is_correlated
    )
    return pa.table(
        {
            "one": left["symbol"].take(i),
            "two": right["symbol"].take(j),
            "common_hours": n[i, j].astype(np.int64),
            "correlation": np.minimum(correlation[i, j], 1.0),
        }
    )


def _compute_pairwise_sums(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the count and the sums of x, y, xx, yy and xy over the common hours of each left (x) and right (y) symbol."""
    sums = np.zeros((6, left.num_rows, right.num_rows))
    points = [_sort_points_by_hour(block) for block in (left, right)]
    common_hours = np.intersect1d(points[0][0], points[1][0])
    for start in range(0, len(common_hours), _HOURS_PER_BATCH):
        (i, x, has_x), (j, y, has_y) = (
            _build_return_matrices(
                *side, common_hours[start : start + _HOURS_PER_BATCH]
            )
            for side in points
        )
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (left_matrix, right_matrix) in zip(sums, factors):
            total[np.ix_(i, j)] += left_matrix @ right_matrix.T
    return sums


def _sort_points_by_hour(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the block's histories into arrays of hours, symbol indices and returns, sorted by hour."""
    history = block["history"].combine_chunks()
    hours, returns = (
        history.flatten().field(name).to_numpy() for name in ("hour", "change")
    )
    order = np.argsort(hours, kind="stable")
    return (
        hours[order],
        history.value_parent_indices().to_numpy()[order],
        returns[order],
    )


def _build_return_matrices(
    hours: np.ndarray,
    symbol_indices: np.ndarray,
    returns: np.ndarray,
    batch_hours: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of symbols active in ``batch_hours``, their zero-filled return matrix and a presence mask."""
    point_indices = np.arange(
        *np.searchsorted(hours, [batch_hours[0], batch_hours[-1] + 1])
    )
    point_indices = point_indices[np.isin(hours[point_indices], batch_hours)]
    active_symbols, rows = np.unique(symbol_indices[point_indices], return_inverse=True)
    values, mask = np.zeros((2, len(active_symbols), len(batch_hours)))
    columns = np.searchsorted(batch_hours, hours[point_indices])
    values[rows, columns], mask[rows, columns] = returns[point_indices], 1
    return active_symbols, values, mask
