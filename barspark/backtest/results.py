"""Derives trades, equity curves and summaries from the position ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barspark.functions.clock import date_of
from barspark.functions.columns import named_columns
from barspark.operators.merge import get_latest_records
from barspark.operators.timeline import Timeline

CLOSED = "exit_code > 0"
PNL = "round(side * (close - entry_price), 2)"
WIN_RATE = "coalesce(try_divide(100D * wins, total_trades), 0D)"

TRADE_COLUMNS = {
    "entry_time": "entry_time",
    "exit_time": "ts",
    "entry_price": "entry_price",
    "exit_price": "close",
    "pnl": PNL,
    "pnl_pct": "100 * side * (close - entry_price) / entry_price",
}
METRIC_COLUMNS = [
    "total_trades",
    "win_rate",
    "total_pnl",
    "total_pnl_pct",
    "max_drawdown_pct",
    "equity_return_pct",
]


def trades(ledger: Timeline, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per closed position, numbered from 1 within its run. ``pnl`` is per unit."""
    closed_trades = ledger.where(CLOSED).running(trade_no=("sum", "1"))
    return closed_trades.rows.select(
        *ledger.keys,
        *named_columns(trade_no="int(trade_no)", **TRADE_COLUMNS),
        *extra_columns,
    )


def positions(ledger: Timeline) -> DataFrame:
    """Return one row per position with its limits. A position still held at the end has ``exit_reason`` ``open``."""
    position_rows = _with_trade_no(ledger).rows
    return get_latest_records(
        position_rows, [*ledger.keys, "trade_no"], "ts"
    ).selectExpr(
        *ledger.keys,
        "trade_no",
        "entry_time",
        f"IF({CLOSED}, ts, NULL) AS exit_time",
        "entry_price",
        f"IF({CLOSED}, close, NULL) AS exit_price",
        f"IF({CLOSED}, {PNL}, NULL) AS pnl",
        "stop_price",
        "target_price",
        "coalesce(exit_reason, 'open') AS exit_reason",
    )


def excursions(ledger: Timeline) -> DataFrame:
    """Return each closed trade's maximum price excursions. Requires a detailed ledger with ``high`` and ``low`` arrays."""
    timeline = ledger.add(entry_no="int(array_position(times, entry_time))")
    timeline = timeline.add(
        **{
            f"held_{name}": f"slice({name}, entry_no + 1, bars)"
            for name in ("times", "high", "low")
        }
    )

    def build_extreme_expr(prices: str, array_func: str, sign: str) -> str:
        """Build a (price, ts) struct expression that sorts the most extreme price first, breaking ties by earliest time."""
        price = f"{array_func}({prices})"
        time = f"element_at(held_times, int(array_position({prices}, {price})))"
        return (
            f"IF(entry_no < bars, struct({sign}{price} AS price, {time} AS ts), NULL)"
        )

    segment_exprs = {
        "entry_high": "get(high, entry_no - 1)",
        "entry_low": "get(low, entry_no - 1)",
        "highest": build_extreme_expr("held_high", "array_max", "-"),
        "lowest": build_extreme_expr("held_low", "array_min", ""),
        "exit_time": f"IF({CLOSED}, ts, NULL)",
    }
    timeline = timeline.add(**segment_exprs).only(
        "side",
        "exit_code",
        "entry_time",
        "entry_price",
        "bars",
        "entry_no",
        *segment_exprs,
    )
    return (
        _with_trade_no(timeline)
        .rows.groupBy(*ledger.keys, "trade_no", "entry_time", "entry_price")
        .agg(
            *named_columns(
                bars_held="sum(bars - entry_no)",
                **{name: f"min({name})" for name in segment_exprs},
            )
        )
        .where("exit_time IS NOT NULL")
        .selectExpr(
            *ledger.keys,
            "trade_no",
            "entry_high",
            "entry_low",
            "bars_held",
            "100 * (-highest.price / entry_price - 1) AS best_pct",
            "highest.ts AS best_ts",
            "100 * (lowest.price / entry_price - 1) AS worst_pct",
            "lowest.ts AS worst_ts",
            f"{date_of('entry_time')} != {date_of('exit_time')} AS overnight",
        )
    )


def with_growth(ledger: Timeline) -> Timeline:
    """Add ``growth``, the equity per unit of capital, and each segment's maximum ``drawdown_pct``.

    Every position invests all the capital, so growth is the cumulative product of ``worth`` at each exit.
    """
    timeline = ledger.running(
        before=True, banked=("product", f"IF({CLOSED}, worth, 1D)")
    )
    timeline = timeline.add(stake="coalesce(banked, 1D)")
    timeline = timeline.running(
        before=True, peak=("max", "greatest(stake * best, stake * worst)")
    )
    # Minimum ratio of equity to its peak. With negative equity, the lower peak would give the smaller ratio,
    # so the true peak must be used explicitly.
    trough = """CASE WHEN stake <= 0 THEN stake * best / greatest(peak, 1D)
                     WHEN worst < 0 THEN stake * worst / greatest(peak, 1D, stake * best)
                     ELSE least(stake * worst / greatest(peak, 1D), dip) END"""
    return timeline.add(
        growth="stake * worth", drawdown_pct=f"100 * (1 - least(1D, {trough}))"
    )


def equity_points(growth_ledger: Timeline) -> DataFrame:
    """Return each segment's part of the equity curve as the array ``points``.

    Requires the output of ``with_growth`` on a detailed ledger that includes ``initial_capital``.
    """
    point = "struct(time AS ts, initial_capital * stake * bar_worth AS equity)"
    return growth_ledger.select(
        points=f"zip_with(times, worths, (time, bar_worth) -> {point})"
    )


def equity(growth_ledger: Timeline) -> DataFrame:
    """Return the equity and drawdown at every bar. Requires the same input as ``equity_points``."""
    growth = "stake * worths[bar_no]"
    return growth_ledger.rows.selectExpr(
        "*", "posexplode(times) AS (bar_no, time)"
    ).selectExpr(
        *growth_ledger.keys,
        "time AS ts",
        f"{_in_position('bar_no')} AS in_position",
        f"initial_capital * {growth} AS equity",
        f"100 * (1 - {growth} / greatest(1D, peak, stake * peaks[bar_no], {growth})) AS drawdown_pct",
    )


def totals(growth_ledger: Timeline, **extra_aggs: str) -> DataFrame:
    """Aggregate counts, PnL in points, maximum drawdown, return and ``extra_aggs`` for each run that has bars."""
    return growth_ledger.rows.groupBy(*growth_ledger.keys).agg(
        *named_columns(
            bars="sum(bars)",
            total_trades=f"count_if({CLOSED})",
            wins=f"count_if({CLOSED} AND {PNL} > 0)",
            total_pnl=f"round(sum(IF({CLOSED}, {PNL}, 0D)), 2)",
            max_drawdown_pct="max(drawdown_pct)",
            equity_return_pct="100 * (max_by(growth, ts) - 1)",
            **extra_aggs,
        )
    )


def summary(runs: DataFrame, growth_ledger: Timeline) -> DataFrame:
    """Add ``bars`` and the ``METRIC_COLUMNS`` to each run; all are 0 for a run without bars."""
    run_totals = totals(growth_ledger)
    agg_columns = [
        name for name in run_totals.columns if name not in growth_ledger.keys
    ]
    return (
        runs.join(run_totals, list(growth_ledger.keys), "left")
        .selectExpr(
            *runs.columns, *(f"coalesce({name}, 0) AS {name}" for name in agg_columns)
        )
        .selectExpr(
            "*",
            f"{WIN_RATE} AS win_rate",
            "100 * total_pnl / initial_capital AS total_pnl_pct",
        )
    )


def _in_position(bar_no: str) -> str:
    """Return a SQL predicate for whether a position is open after the given bar of a detailed segment."""
    return f"((times[{bar_no}] >= entry_time AND NOT ({CLOSED} AND {bar_no} = bars - 1)) IS TRUE)"


def _with_trade_no(ledger: Timeline) -> Timeline:
    """Filter to rows with a position and add that position's ``trade_no``."""
    position_rows = ledger.where("side IS NOT NULL").running(
        before=True, closed_before=("sum", f"int({CLOSED})")
    )
    return position_rows.add(trade_no="int(coalesce(closed_before, 0) + 1)")
