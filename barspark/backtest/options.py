"""Execute trades signaled on the spot price by buying options instead of the underlying."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barspark.backtest import results
from barspark.backtest.engine import RUN, deduplicate_runs, trade_by_direction
from barspark.functions.clock import date_of
from barspark.functions.columns import named_columns
from barspark.operators.asof import asof_join_bars
from barspark.operators.lookup import with_join_hint
from barspark.schemas import SERIES_KEY
from barspark.session import checkpoint

# An option series name encodes the type (call or put), the expiry as YYMMDD, and the strike.
_OPTION_NAME_PATTERN = r"\A[cp]_([0-9]{2})([0-9]{2})([0-9]{2})_[0-9]+\z"
_ENTRY_JOIN_KEY = ["symbol", "timeframe", "is_short", "entry_time"]

FILL_COLUMNS = ["option_series", "entry_premium", "quote_time", "exit_premium", "pnl"]


def trade_through_options(
    bars: DataFrame, runs: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Simulate each run, going short if ``is_short`` is true, and return its closed trades with their ``option_fills``."""
    runs, distinct_runs = deduplicate_runs(runs, ["is_short"])
    run_attributes = distinct_runs.select(*RUN, "symbol", "timeframe", "is_short")
    fills = option_fills(
        results.trades(trade_by_direction(bars, distinct_runs, RUN)).join(
            run_attributes, RUN
        ),
        bars,
    )
    fills_with_ids = fills.join(with_join_hint(runs.select(*ids, *RUN)), RUN)
    return fills_with_ids.select(
        *ids, "trade_no", "entry_time", "exit_time", *FILL_COLUMNS
    )


def option_fills(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``FILL_COLUMNS`` to each trade by simulating the purchase of a call, or a put if ``is_short`` is true.

    Candidates are unexpired options with the trade's symbol and timeframe that close above 0 at ``entry_time``.
    They are ranked by earliest expiry, then strike nearest to ``entry_price``, then lowest strike, then series
    name. The option is sold at its latest close at or before ``exit_time``, which may be the entry quote.
    All five columns are null if there is no candidate.

    A contract is selected once per distinct entry, and only the selected contracts' bars are shuffled.
    """
    trades = checkpoint(trades.drop("pnl"))
    entry_key = [*_ENTRY_JOIN_KEY, "entry_price"]
    sort_key = "struct(expiry, abs(strike - entry_price), strike, series, close)"
    selected_contracts = checkpoint(
        _get_option_quotes(bars)
        .join(with_join_hint(trades.select(*entry_key).distinct()), _ENTRY_JOIN_KEY)
        .groupBy(*entry_key)
        .agg(*named_columns(best=f"min({sort_key})"))
        .selectExpr(*entry_key, "best.series", "best.close AS entry_premium")
    )
    entry_fills = trades.join(
        with_join_hint(selected_contracts, selected_contracts.count()),
        entry_key,
        "left",
    )
    quotes = bars.join(
        with_join_hint(selected_contracts.select(*SERIES_KEY).distinct()),
        SERIES_KEY,
        "left_semi",
    )
    exit_fills = asof_join_bars(
        entry_fills.where("series IS NOT NULL"),
        quotes,
        SERIES_KEY,
        "exit_time",
        ["close"],
    )
    return exit_fills.unionByName(
        entry_fills.where("series IS NULL"), allowMissingColumns=True
    ).selectExpr(
        *trades.columns,
        "series AS option_series",
        "entry_premium",
        "bar_before.ts AS quote_time",
        "bar_before.close AS exit_premium",
        "round(bar_before.close - entry_premium, 2) AS pnl",
    )


def _get_option_quotes(bars: DataFrame) -> DataFrame:
    options = bars.where(
        f"(series LIKE 'c%' OR series LIKE 'p%') AND close > 0 AND series RLIKE r'{_OPTION_NAME_PATTERN}'"
    )
    return options.selectExpr(
        *SERIES_KEY,
        "close",
        "ts AS entry_time",
        "startswith(series, 'p') AS is_short",
        f"try_cast(regexp_replace(series, r'{_OPTION_NAME_PATTERN}', '20$1-$2-$3') AS DATE) AS expiry",
        "try_cast(substring_index(series, '_', -1) AS DOUBLE) AS strike",
    ).where(f"expiry >= {date_of('entry_time')}")
