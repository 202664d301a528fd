"""Clusters trading days by return and range to distinguish quiet, trending and volatile regimes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.indicators.sessions import with_session_date
from barspark.operators.resample import candle_aggregates
from barspark.session import checkpoint
from barspark.sources.table import Table

Centroid = tuple[float, float]

# K-means has converged when an iteration reassigns at most this fraction of the days.
_CONVERGENCE_FRACTION = 0.01

_CENTROID_AGGREGATES = {
    "return_pct": "avg(return_pct)",
    "range_pct": "avg(range_pct)",
    "days": "count(*)",
}


def compute_session_features(bars: DataFrame) -> DataFrame:
    """Compute each day's return and range as a percentage of its open, clipped so that bad bars cannot dominate."""
    daily_bars = (
        with_session_date(bars)
        .groupBy("symbol", "session_date")
        .agg(*candle_aggregates())
    )
    return daily_bars.where("open > 0").selectExpr(
        "symbol",
        "session_date",
        "greatest(-10, least(10, 100 * (close / open - 1))) AS return_pct",
        "greatest(0, least(10, 100 * (high - low) / open)) AS range_pct",
    )


def _centroid_distances_sql(centroids: Sequence[Centroid]) -> str:
    centroid_structs = ", ".join(f"struct({x}D AS x, {y}D AS y)" for x, y in centroids)
    return f"transform(array({centroid_structs}), centre -> hypot(return_pct - centre.x, range_pct - centre.y))"


def _nearest_centroid_sql(centroids: Sequence[Centroid]) -> str:
    return f"int(array_position({_centroid_distances_sql(centroids)}, array_min({_centroid_distances_sql(centroids)})))"


def _reseed_empty_clusters(
    features: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < num_clusters:
        distances = features.selectExpr(
            f"array_min({_centroid_distances_sql(centroids)}) AS gap",
            "return_pct",
            "range_pct",
        )
        max_distance, *farthest_point = distances.selectExpr("max(struct(*))").first()[
            0
        ]
        if max_distance == 0:
            break
        centroids = [*centroids, tuple(farthest_point)]
    return centroids


def fit_kmeans(features: DataFrame, num_clusters: int = 4) -> str:
    """Fit k-means and return a SQL expression for a day's regime, numbered from 1 by ascending mean return.

    Each iteration runs one aggregation. Clusters are initialized from return quantiles rather than at
    random, so the result is reproducible and never worse than the quantile split. Every iteration that
    reassigns a day lowers the within-cluster sum of squares, which guarantees convergence.
    """
    quantiles = features.approxQuantile(
        "return_pct", [i / num_clusters for i in range(1, num_clusters)], 1e-4
    )
    if not quantiles:
        return "int(NULL)"
    label_expr = " + ".join(f"int(return_pct > {quantile}D)" for quantile in quantiles)
    prev_label_expr = "-1"
    centroids: dict[int, Centroid] = {}
    while True:
        aggregates = named_columns(**_CENTROID_AGGREGATES, moved="count_if(moved)")
        labelled = features.selectExpr(
            "*", f"{label_expr} AS label", f"label != {prev_label_expr} AS moved"
        )
        clusters = labelled.groupBy("label").agg(*aggregates).collect()
        reassigned_days, total_days = (
            sum(row[name] for row in clusters) for name in ("moved", "days")
        )
        if reassigned_days <= _CONVERGENCE_FRACTION * total_days and len(
            clusters
        ) == len(centroids):
            break
        centroids = {
            row.label: (row.return_pct, row.range_pct) for row in sorted(clusters)
        }
        label_expr, prev_label_expr = (
            _nearest_centroid_sql(
                _reseed_empty_clusters(features, list(centroids.values()), num_clusters)
            ),
            label_expr,
        )
    labels_by_return = sorted(centroids, key=centroids.get)
    return f"int(array_position(array({', '.join(map(str, labels_by_return))}), {prev_label_expr}))"


def assign_session_regimes(
    bars: DataFrame, centroids_table: Table, num_clusters: int = 4
) -> DataFrame:
    """Assign a ``regime`` to each symbol's trading days and write the centroids to ``centroids_table``."""
    features = checkpoint(compute_session_features(bars))
    labelled = features.selectExpr(
        "*", f"{fit_kmeans(features, num_clusters)} AS regime"
    )
    centroids_table.overwrite(
        labelled.groupBy("regime").agg(*named_columns(**_CENTROID_AGGREGATES))
    )
    return labelled
