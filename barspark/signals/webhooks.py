"""Matches webhook alerts to bars and builds trades from them."""

from pyspark.sql import DataFrame

from barspark.functions.clock import bucket_start
from barspark.functions.columns import named_columns
from barspark.operators.asof import asof_join_bars
from barspark.operators.lookup import with_join_hint
from barspark.operators.timeline import Timeline, has_oversized_key

ALERT_FLAGS = {"external_signal": "entry", "external_signal_exit": "exit"}


def filter_valid_signals(raw_signals: DataFrame) -> DataFrame:
    """Keep signals with a symbol, a timestamp and a normalized kind of ``entry`` or ``exit``. Does not deduplicate."""
    return raw_signals.selectExpr(
        "signal_id", "provider", "symbol", "lower(trim(kind)) AS kind", "fired_at"
    ).where("symbol IS NOT NULL AND fired_at IS NOT NULL AND kind IN ('entry', 'exit')")


def match_signals_to_bars(raw_signals: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each distinct valid signal to the candle it fired in and the next bar, whose open is the fill price.

    ``bars`` must contain one series per symbol.
    """
    signals = filter_valid_signals(raw_signals).distinct()
    return asof_join_bars(
        signals, bars, ["symbol"], "fired_at", ["open", "high", "low"]
    ).selectExpr(
        *signals.columns,
        "bar_before.ts AS candle_ts",
        "bar_before.high AS candle_high",
        "bar_before.low AS candle_low",
        "bar_after.ts AS fill_ts",
        "bar_after.open AS fill_price",
    )


def with_alert_flags(bars: DataFrame, raw_signals: DataFrame) -> DataFrame:
    """Add the ``ALERT_FLAGS`` columns (1 or 0) so that rules can combine webhook alerts with indicators.

    An alert flags the first bar that starts after it fired: the previous candle may have closed hours
    earlier, and flagging it would introduce look-ahead bias. If several alerts map to one bar, the latest
    by time and then ID is used. ``bars`` must contain one series per symbol.
    """
    matched_signals = asof_join_bars(
        filter_valid_signals(raw_signals), bars, ["symbol"], "fired_at", ["close"]
    )
    by_bar = matched_signals.where("bar_after IS NOT NULL").groupBy(
        "symbol", *named_columns(ts="bar_after.ts")
    )
    alerts = with_join_hint(
        by_bar.agg(*named_columns(_alert="max(struct(fired_at, signal_id, kind)).kind"))
    )
    flag_exprs = (
        f"double(_alert <=> '{kind}') AS {name}" for name, kind in ALERT_FLAGS.items()
    )
    return bars.join(alerts, ["symbol", "ts"], "left").selectExpr(
        "* EXCEPT (_alert)", *flag_exprs
    )


def build_signal_trades(raw_signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Pair entries and exits into closed long trades, per provider and symbol.

    Entries while long and exits while flat are ignored, so a signal changes the position exactly when
    its kind differs from that of the previous signal.
    """
    keys = ["provider", "symbol"]
    provider_signals = raw_signals.where("provider IS NOT NULL")
    fills = match_signals_to_bars(provider_signals, bars).where("fill_ts IS NOT NULL")
    timeline = Timeline.of(
        fills,
        keys,
        lookback=1,
        order=["fired_at", "signal_id"],
        cell=bucket_start(1, "fired_at"),
        split=has_oversized_key(provider_signals, keys),
    )
    timeline = timeline.add(
        acts=f"kind != coalesce({timeline.lag('kind')}, 'exit')"
    ).where("acts")
    timeline = timeline.running(
        opened=(
            "last",
            "IF(kind = 'entry', struct(signal_id, fill_ts, fill_price), NULL)",
        )
    )
    return timeline.rows.where("kind = 'exit'").selectExpr(
        "opened.signal_id AS entry_signal_id",
        "signal_id AS exit_signal_id",
        *keys,
        "opened.fill_ts AS entry_time",
        "fill_ts AS exit_time",
        "opened.fill_price AS entry_price",
        "fill_price AS exit_price",
        "round(fill_price - opened.fill_price, 2) AS pnl",
    )
