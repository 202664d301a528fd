"""Trades each basket as a single instrument, so that rules, stops and targets apply to all legs together.

A basket's quote becomes the ``close`` of a series. Templates can therefore also reference any operand that
requires only close prices: for example, ``rsi_14`` is then the RSI of the ratio or premium.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barspark.catalog.template_trading import strategy_trades_from_bars
from barspark.indicators.graph import Operand
from barspark.schemas import SERIES_KEY
from barspark.session import checkpoint
from barspark.signals.baskets import option_basket_premium, pair_ratio_zscore

# Offsetting legs leave floating-point error in their sum, which must not be treated as a positive price.
_PREMIUM_DECIMALS = 6


def pair_trades(
    legs: DataFrame,
    bars: DataFrame,
    templates: DataFrame,
    operands: Mapping[str, Operand] | None = None,
    stop_pct: float = 1.0,
    target_pct: float = 2.0,
) -> DataFrame:
    """Return the closed trades on each two-leg basket's price ratio. Templates may reference ``ratio_zscore``.

    Going long buys the first leg and sells the same value of the second. PnL in points is meaningless for a ratio,
    so only the percentage is returned. As in ``option_basket_trades``, ``bars`` must contain a single timeframe.
    """
    quotes = pair_ratio_zscore(legs, bars).selectExpr(
        "basket_id", "ts", "ratio AS close", "zscore AS ratio_zscore"
    )
    return _key_by_basket(
        strategy_trades_from_bars(
            _quotes_to_series(quotes), templates, operands, stop_pct, target_pct
        )
    ).drop("pnl")


def option_basket_trades(
    legs: DataFrame,
    bars: DataFrame,
    templates: DataFrame,
    operands: Mapping[str, Operand] | None = None,
    stop_pct: float = 1.0,
    target_pct: float = 2.0,
) -> DataFrame:
    """Return the closed trades on each basket's ``combined_premium``. Templates may reference ``premium_ma`` and ``basket_delta``.

    Going long takes the legs as defined, and going short reverses them all. Limits are percentages of the
    premium, so positions open only while it is positive. To sell a straddle, define it with long legs and go short.
    """
    premiums = option_basket_premium(legs, bars)
    quotes = premiums.selectExpr(
        "*", f"round(combined_premium, {_PREMIUM_DECIMALS}) AS close"
    )
    return _key_by_basket(
        strategy_trades_from_bars(
            _quotes_to_series(quotes), templates, operands, stop_pct, target_pct
        )
    )


def _quotes_to_series(quotes: DataFrame) -> DataFrame:
    """Replace ``basket_id`` with a series key. The quotes are checkpointed because the backtest reads them more than once."""
    key_exprs = ["string(basket_id) AS symbol", "'' AS timeframe", "'basket' AS series"]
    return checkpoint(quotes, free_shuffles=True).selectExpr(
        *key_exprs, "* EXCEPT (basket_id)"
    )


def _key_by_basket(trades: DataFrame) -> DataFrame:
    return trades.selectExpr(
        "strategy",
        "bigint(symbol) AS basket_id",
        f"* EXCEPT (strategy, {', '.join(SERIES_KEY)})",
    )
