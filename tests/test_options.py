from datetime import timedelta

from barspark.backtest.options import FILL_COLUMNS, option_fills
from tests.support import MONDAY, bar, make_input_df, values

DAY = timedelta(days=1)
TRADES_SCHEMA = (
    "trade_no INT, symbol STRING, timeframe STRING, is_short BOOLEAN, entry_time TIMESTAMP_NTZ, "
    "exit_time TIMESTAMP_NTZ, entry_price DOUBLE"
)


def test_option_fills_use_nearest_expiry_and_strike_at_latest_quote(spark):
    entry_quotes = {
        "c_250602_90": 11,
        "c_250602_110": 2,
        "c_250602_0110": 3,
        "c_250605_100": 5,
        "p_250605_100": 4,
    }
    ineligible_quotes = {
        "c_250530_100": 1,
        "c_250602_100": 0,
        "c_250600_100": 1,
        "c_250602_1e2": 1,
        "C_250602_100": 1,
    }
    rows = [
        bar(MONDAY, close, series=contract)
        for contract, close in (entry_quotes | ineligible_quotes).items()
    ]
    rows += [
        bar(MONDAY + days * DAY, 11 + days / 10, series="c_250602_90")
        for days in (1, 3)
    ]
    rows += [
        bar(MONDAY, 1, series="c_250602_101", timeframe="1m"),
        bar(MONDAY + DAY, 1, series="c_250602_99"),
    ]
    trades = [
        (1, "A", "5m", False, MONDAY, MONDAY + 2 * DAY, 100.0),
        (2, "A", "5m", False, MONDAY, MONDAY + 3 * DAY, 100.0),
        (3, "A", "5m", False, MONDAY, MONDAY + DAY, 100.05),
        (4, "A", "5m", True, MONDAY, MONDAY + DAY, 100.0),
        (5, "A", "5m", False, MONDAY + DAY, MONDAY + 3 * DAY, 100.0),
        (6, "B", "5m", False, MONDAY, MONDAY + DAY, 100.0),
    ]
    fills = option_fills(
        spark.createDataFrame(trades, TRADES_SCHEMA),
        make_input_df(spark, "ohlc_bars", rows),
    )
    assert values(fills, "trade_no", *FILL_COLUMNS) == [
        (1, "c_250602_90", 11, MONDAY + DAY, 11.1, 0.1),
        (2, "c_250602_90", 11, MONDAY + 3 * DAY, 11.3, 0.3),
        (3, "c_250602_0110", 3, MONDAY, 3, 0),
        (4, "p_250605_100", 4, MONDAY, 4, 0),
        (5, *[None] * 5),
        (6, *[None] * 5),
    ]
