"""Indicators that combine price with volume or open interest. Negative volume is treated as zero."""

from pyspark.sql import DataFrame

from barspark.functions.clock import bucket_start
from barspark.functions.compare import above, below
from barspark.indicators.momentum import TYPICAL_PRICE
from barspark.indicators.sessions import RUNNING_SESSION_WINDOW, with_session_date
from barspark.operators.timeline import Timeline
from barspark.schemas import BAR_KEY

TRADED_VOLUME = "greatest(volume, 0)"
TURNOVER = f"{TYPICAL_PRICE} * {TRADED_VOLUME}"

BUILDUPS = {
    "long_buildup": "price_change > 0 AND oi_change > 0",
    "short_buildup": "price_change < 0 AND oi_change > 0",
    "long_unwinding": "price_change < 0 AND oi_change < 0",
    "short_covering": "price_change > 0 AND oi_change < 0",
}


def money_flow_index(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the money flow index: positive flow as a percentage of recent positive and negative flow."""
    timeline = Timeline.of(bars, lookback=period).add(
        price=TYPICAL_PRICE, flow=TURNOVER
    )
    timeline = timeline.add(last_price=timeline.lag("price"))
    timeline = timeline.add(
        inflow=f"CAST({above('price', 'last_price')} AS INT) * flow",
        outflow=f"CAST({below('price', 'last_price')} AS INT) * flow",
    )
    timeline = timeline.add(
        bought=timeline.rolling("sum", "inflow", period),
        sold=f"sum(outflow) {timeline.last_rows(period)}",
    )
    return timeline.select(mfi="try_divide(100 * bought, bought + sold)")


def session_vwap(bars: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price since the day's first bar."""
    return with_session_date(bars).selectExpr(
        *BAR_KEY,
        f"sum({TRADED_VOLUME}) {RUNNING_SESSION_WINDOW} AS session_volume",
        f"try_divide(sum({TURNOVER}) {RUNNING_SESSION_WINDOW}, sum({TRADED_VOLUME}) {RUNNING_SESSION_WINDOW}) AS vwap",
    )


def anchored_vwap(bars: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price since each symbol's latest anchor.

    ``bars`` holds one series per symbol, and ``anchors`` holds the ``symbol`` and ``ts`` of each anchor.
    Bars before a symbol's first anchor are dropped.
    """
    bar_events = bars.selectExpr(
        "symbol",
        "ts",
        "true AS is_bar",
        f"{TRADED_VOLUME} AS traded",
        f"{TURNOVER} AS turnover",
    )
    anchor_events = (
        anchors.select("symbol", "ts").distinct().selectExpr("*", "false AS is_bar")
    )
    events = bar_events.unionByName(anchor_events, allowMissingColumns=True)

    timeline = Timeline.of(
        events, ["symbol"], order=["ts", "is_bar"], cell=bucket_start(15)
    )
    timeline = timeline.running(anchor_at=("max", "IF(is_bar, NULL, ts)")).where(
        "is_bar AND anchor_at IS NOT NULL"
    )
    timeline = timeline.branch(lambda df: df, ["symbol", "anchor_at"]).running(
        anchored_bars=("sum", "1L"),
        traded=("sum", "traded"),
        turnover=("sum", "turnover"),
    )
    return timeline.rows.selectExpr(
        "symbol",
        "ts",
        "anchor_at",
        "anchored_bars",
        "try_divide(turnover, traded) AS avwap",
    )


def open_interest_buildup(bars: DataFrame, volume_period: int = 20) -> DataFrame:
    """Classify futures or options bars as long buildup, short buildup, long unwinding or short covering."""
    timeline = Timeline.of(
        bars.where("open_interest IS NOT NULL"), lookback=volume_period
    )
    timeline = timeline.add(
        price_change=f"close - {timeline.lag('close')}",
        oi_change=f"open_interest - {timeline.lag('open_interest')}",
        usual_volume=timeline.rolling("avg", "volume", volume_period),
    )
    return timeline.select(
        "price_change",
        "oi_change",
        buildup=f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in BUILDUPS.items())} END",
        volume_confirmed="coalesce(volume > usual_volume, false)",
    )
