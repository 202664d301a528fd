"""Distribution statistics for returns and bar slice requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barspark.backtest.signals import RANGE_COLUMNS
from barspark.functions.columns import named_columns
from barspark.operators.timeline import Timeline
from barspark.schemas import SERIES_KEY

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500


def compute_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of each series' bar-to-bar percentage returns using mergeable sketches."""
    timeline = Timeline.of(bars, lookback=1)
    returns = (
        timeline.add(before=timeline.lag("close"))
        .where("before > 0")
        .select(change="100 * (close / before - 1)")
    )
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    sketch_expr = (
        f"percentile_approx(change, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    quantile_exprs = [
        f"quantiles[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    ]
    return (
        returns.groupBy(*SERIES_KEY)
        .agg(*named_columns(return_count="count(*)", quantiles=sketch_expr))
        .selectExpr(*SERIES_KEY, "return_count", *quantile_exprs)
    )


def compute_slice_demand(requests: DataFrame) -> DataFrame:
    """Return the request count, distinct slice count and best-case cache hit rate per symbol.

    ``requests`` must include the range columns. The grand total row has a null symbol.
    """
    return (
        requests.groupBy(*RANGE_COLUMNS)
        .count()
        .rollup("symbol")
        .agg(*named_columns(requests="sum(count)", distinct_slices="count(*)"))
        .selectExpr("*", "100 * (1 - distinct_slices / requests) AS best_hit_rate")
    )
