"""Time series that aggregate the legs of a basket per bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.functions.compare import above
from barspark.functions.recurrences import memory, span_alpha
from barspark.indicators.standard import smoothing_kernel
from barspark.operators.lookup import with_join_hint
from barspark.operators.range_join import RangeTable, clamp_ranges, join_ranges
from barspark.operators.timeline import Timeline, has_oversized_key
from barspark.session import checkpoint

CONTRACT_KEY = ["symbol", "series"]

# A ratio is treated as constant if its standard deviation is below this fraction of its mean.
_MIN_RELATIVE_STDDEV = 1e-7


def _holding_periods(legs: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each leg as a closed range, with its basket's leg count (``legs``) and lowest leg ID (``first_leg``)."""
    leg_counts = with_join_hint(
        legs.groupBy("basket_id").agg(
            *named_columns(legs="count(*)", first_leg="min(leg_id)")
        ),
        legs.count(),
    )
    periods = legs.join(leg_counts, "basket_id").withColumnsRenamed(
        {"from_ts": "range_start", "to_ts": "range_end"}
    )
    return checkpoint(clamp_ranges(periods, bars))


def _join_leg_bars(
    periods: DataFrame, bars: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return join_ranges(
        bars.selectExpr(*CONTRACT_KEY, "ts", *columns),
        periods,
        ["leg_id"],
        CONTRACT_KEY,
    )


def _build_basket_timeline(df: DataFrame, bars: DataFrame, period: int) -> Timeline:
    """Build a timeline keyed by basket.

    Skew is checked on ``bars``, since a basket that requires all its legs has no more rows than any leg's series.
    """
    return Timeline.of(
        df,
        ["basket_id"],
        lookback=period - 1,
        split=has_oversized_key(bars, CONTRACT_KEY),
    )


def option_basket_premium(
    legs: DataFrame, bars: DataFrame, period: int = 20
) -> DataFrame:
    """Compute each basket's combined premium, its moving average and the net delta where every leg has a bar.

    As elsewhere in this module, ``bars`` must contain a single timeframe.
    """
    leg_bars = _join_leg_bars(_holding_periods(legs, bars), bars, ["close", "delta"])
    totals = leg_bars.groupBy("basket_id", "legs", "ts").agg(
        *named_columns(
            quoted="count(*)",
            combined_premium="sum(coalesce(quantity, 1) * close)",
            basket_delta="IF(count(delta) = count(*), sum(coalesce(quantity, 1) * delta), NULL)",
        )
    )
    timeline = _build_basket_timeline(totals.where("quoted = legs"), bars, period)
    return timeline.select(
        "combined_premium",
        "basket_delta",
        premium_ma=timeline.rolling("avg", "combined_premium", period),
    )


def pair_ratio_zscore(
    legs: DataFrame, bars: DataFrame, period: int = 20, threshold: float = 2.0
) -> DataFrame:
    """Compute each two-leg basket's price ratio and rolling z-score, with a signal beyond +/- ``threshold``."""
    leg_bars = _join_leg_bars(
        _holding_periods(legs, bars).where("legs = 2"),
        bars.where("close > 0"),
        ["close"],
    )
    ratio_expr = "max(IF(leg_id = first_leg, close, NULL)) / max(IF(leg_id = first_leg, NULL, close))"
    ratios = (
        leg_bars.groupBy("basket_id", "ts")
        .agg(*named_columns(ratio=ratio_expr))
        .where("ratio IS NOT NULL")
    )

    timeline = _build_basket_timeline(ratios, bars, period)
    timeline = timeline.add(
        middle=timeline.rolling("avg", "ratio", period),
        deviation=timeline.rolling("stddev_samp", "ratio", period),
    )
    timeline = timeline.add(
        zscore=f"IF(deviation >= {_MIN_RELATIVE_STDDEV} * middle, (ratio - middle) / deviation, NULL)"
    )
    signal_expr = f"CASE WHEN zscore < -{threshold} THEN 'long' WHEN zscore > {threshold} THEN 'short' END"
    return timeline.select("ratio", "zscore", signal=signal_expr)


def basket_signal(legs: DataFrame, bars: DataFrame, span: int = 20) -> DataFrame:
    """Count the legs that close above their EMA, and signal when all legs do."""
    periods = RangeTable(_holding_periods(legs, bars), ["leg_id"], CONTRACT_KEY)
    alpha = span_alpha(span)
    timeline = Timeline.of(
        periods.rows_for(bars, with_history=True), CONTRACT_KEY, lookback=memory(alpha)
    )
    trends = timeline.apply(
        smoothing_kernel(average=("close", alpha)), ["close"]
    ).select(is_long=above("close", "average"))
    return (
        periods.join(trends)
        .groupBy("basket_id", "ts", "legs")
        .agg(*named_columns(legs_quoted="count(*)", legs_long="count_if(is_long)"))
        .selectExpr("*", "legs_long = legs AS signal")
    )
