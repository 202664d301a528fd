"""Small test cases with hand-calculated results, covering trend reversals, ties, warm-up boundaries and gaps.

Unless overridden, each bar has open = close, high = close + 1, low = close - 1 and volume = 10.
"""

import math
from datetime import datetime, timedelta

import pytest

from barspark.backtest import results
from barspark.backtest.positions import follow_signal, build_ledger
from barspark.backtest.requests import validate
from barspark.backtest.signals import build_signal_days
from barspark.indicators import (
    momentum,
    patterns,
    sessions,
    standard,
    trailing_levels,
    trend,
    volume,
)
from barspark.operators.breach import find_first_breach
from barspark.quality.bars import find_anomalies, find_gaps, find_resampling_mismatches
from barspark.quality.sources import reconcile
from barspark.schemas import PRICES
from barspark.settings import RUN_DATE
from barspark.signals import baskets, webhooks
from tests.support import (
    MONDAY,
    bar,
    make_bars_from_closes,
    make_feed_row,
    make_input_df,
    make_request,
    rule,
    values,
)

BAR, DAY = timedelta(minutes=5), timedelta(days=1)

# Each case is (indicator, parameters, close prices, expected values by column).
SERIES_CASES = [
    (
        trailing_levels.supertrend,
        (1, 1),
        [10, 11, 9, 8, 12],
        {"supertrend": [8, 9, 9, 10, 7], "direction": [1, 1, 1, -1, 1]},
    ),
    (
        trailing_levels.parabolic_sar,
        (0.1, 0.2),
        [10, 12, 14, 16, 9],
        {"sar": [9, 9, 9, 10.2, 17], "direction": [1, 1, 1, 1, -1]},
    ),
    (
        trailing_levels.half_trend,
        (),
        [10, 14, 15, 11, 9, 16, 18],
        {"level": [9, 9, 13, 13, 12, 12, 15], "direction": [1, 1, 1, 1, -1, -1, 1]},
    ),
    (
        trend.aroon,
        (2,),
        [5, 5, 3, 3, 6],
        {
            "aroon_up": [None, None, 50, 0, 100],
            "aroon_down": [None, None, 100, 100, 50],
        },
    ),
    (
        trend.adx,
        (2,),
        [10, 12, 11],
        {"di_plus": [None, 200 / 3, 200 / 7], "adx": [None, 100, 100 / 3]},
    ),
    (
        trend.weighted_averages,
        (4,),
        [1, 2, 3, 4, 10],
        {"wma_4": [*[None] * 3, 3, 6], "hma_4": [*[None] * 4, 73 / 9]},
    ),
    (
        trend.smoothed_averages,
        (2, 4),
        [8, 4, 4],
        {"smma_2": [8, 6, 5], "wilder_4": [8, 7, 6.25]},
    ),
    (
        trend.range_breakouts,
        (2,),
        [10, 10, 11, 13, 5],
        {"direction": ["up", "down"], "range_mid": [10.5, 12]},
    ),
    (
        momentum.stochastic,
        (2, 2),
        [10, 12, 11],
        {
            "stoch_k": [None, 75, 100 / 3],
            "stoch_d": [None, None, 325 / 6],
            "williams_r": [None, -25, -200 / 3],
        },
    ),
    (
        trend.ichimoku,
        (1, 2, 3),
        [10, 14, 12, 20, 12, 5],
        {
            "senkou_span_a": [*[None] * 3, 13, 12.5, 18],
            "cloud_side": [*[None] * 4, "inside", "below"],
        },
    ),
    (
        trend.trend_intensity,
        (2,),
        [10, 10, 10, 16, 14],
        {"tii": [None, None, None, 100, 75]},
    ),
    (
        trend.price_channels,
        (2, 1),
        [10, 14],
        {
            "keltner_upper": [12, 17],
            "donchian_upper": [None, 15],
            "mrc_upper": [None, 12 + math.sqrt(8)],
        },
    ),
    (
        trailing_levels.qqe,
        (1, 1, 0.5),
        [10, 10, 11, 11, 10, 11],
        {
            "qqe_signal": [None, None, 75, 75, 25, 50],
            "direction": [None, None, 1, -1, -1, 1],
        },
    ),
    (
        momentum.stochastic_rsi,
        (2, 2),
        [10, 12, 11, 12],
        {"stoch_rsi": [None, None, 0, 1], "stoch_rsi_k": [None, None, None, 0.5]},
    ),
    (
        momentum.momentum_oscillators,
        (2,),
        [0, 10, 5, 12],
        {"roc_2": [None, None, None, 20]},
    ),
    (
        momentum.momentum_oscillators,
        (),
        [*[10] * 33, 20, 20],
        {
            "coppock_curve": [*[None] * 23, *[0] * 10, 200 * 10 / 55, 200 * 19 / 55],
            "awesome_oscillator": [*[None] * 33, 2 - 10 / 34, 4 - 20 / 34],
        },
    ),
    (
        standard.derived_indicators,
        (2,),
        [10, 10, 12, 11],
        {
            "moving_avg_rsi": [None, None, None, 82.5],
            "previous_rsi": [None, None, None, 100],
        },
    ),
    (
        standard.derived_indicators,
        (2,),
        [10, 12],
        {"moving_avg_atr": [None, 61 / 27], "macd_histogram": [0, 7 / 351]},
    ),
    (
        standard.derived_indicators,
        (),
        [*[-1, 1] * 10, 19],
        {"price_ratio": [*[None] * 20, 19]},
    ),
    (momentum.cci, (3,), [3, 3, 3, 6], {"cci": [None, None, None, 100]}),
    (
        momentum.fisher_transform,
        (2,),
        [1, 1, 2],
        {"fisher": [None, 0, math.atanh(0.33)], "fisher_signal": [None, None, 0]},
    ),
    (
        volume.money_flow_index,
        (2,),
        [10, 10, 10, 30, 10],
        {"mfi": [None, None, None, 100, 75]},
    ),
    (
        patterns.heikin_ashi,
        (),
        [10, 10.4, 14, 6],
        {
            "ha_open": [10, 10, 10.2, 12.1],
            "pattern": [None, "bullish_indecision", "very_bullish", "very_bearish"],
            "previous_indecision": [False, False, True, False],
        },
    ),
]


def collect_sorted(rows, *columns, by="ts"):
    return [
        row[1] if len(columns) == 1 else row[1:] for row in values(rows, by, *columns)
    ]


def assert_columns(rows, **expected):
    actual = rows.toArrow().sort_by("ts")
    for column, expected_values in expected.items():
        assert actual[column].to_pylist() == pytest.approx(expected_values), column


@pytest.mark.parametrize("case", SERIES_CASES, ids=lambda case: case[0].__name__)
def test_indicators(spark, case):
    indicator, parameters, closes, expected = case
    assert_columns(
        indicator(
            make_input_df(spark, "ohlc_bars", make_bars_from_closes(closes)),
            *parameters
        ),
        **expected
    )


def test_candle_references_span_weekends_but_time_of_day_reference_resets_daily(spark):
    friday = MONDAY - 3 * DAY
    timestamps = [
        friday + 2 * BAR,
        friday + 3 * BAR,
        friday + 4 * BAR,
        MONDAY,
        MONDAY + 4 * BAR,
    ]
    opens = [9.0, 11.0, 10.5, 19.5, 18.0]
    closes = [10, 12, 11, 20, 18]
    rows = [
        bar(ts, close, open=open_price)
        for ts, open_price, close in zip(timestamps, opens, closes)
    ]
    assert_columns(
        sessions.candle_references(make_input_df(spark, "ohlc_bars", rows)),
        today_open=[9, 9, 9, 19.5, 19.5],
        today_high=[11, 13, 13, 21, 21],
        today_low=[9, 9, 9, 19, 17],
        yesterday_high=[None, None, None, 13, 13],
        yesterday_close=[None, None, None, 11, 11],
        previous_low=[None, 9, 11, 10, 19],
        nth_close=[None, None, 10, 12, 11],
        last_3_rising=[False, False, True, True, False],
        at_0930_high=[None, 13, 13, None, None],
    )


def test_buildup_skips_null_open_interest_and_requires_price_and_oi_changes(spark):
    bar_values = [
        (10, 100, 10),
        (11, 110, 10),
        (50, None, 99),
        (10, 120, 11),
        (9, 110, 11),
        (10, 100, 5),
        (10, 90, 6),
    ]
    rows = [
        bar(MONDAY + i * BAR, close, open_interest=open_interest, volume=bar_volume)
        for i, (close, open_interest, bar_volume) in enumerate(bar_values)
    ]
    assert_columns(
        volume.open_interest_buildup(
            make_input_df(spark, "ohlc_bars", rows), volume_period=2
        ),
        oi_change=[None, 10, 10, -10, -10, -10],
        buildup=[
            None,
            "long_buildup",
            "short_buildup",
            "long_unwinding",
            "short_covering",
            None,
        ],
        volume_confirmed=[False, False, True, False, False, True],
    )


def test_multi_timeframe_signal_requires_completed_hour_above_ema(spark):
    nine_am = MONDAY.replace(minute=0)
    ten_am = MONDAY.replace(hour=10, minute=0)
    closes = {
        ten_am - 2 * BAR: 8,
        ten_am - BAR: 10,
        ten_am: 13,
        MONDAY + DAY: 20,
        MONDAY + DAY + BAR: 1,
    }
    actual = sessions.multi_timeframe_signals(
        make_input_df(spark, "ohlc_bars", [bar(*item) for item in closes.items()]),
        span=3,
    )
    assert collect_sorted(actual, "hour_ts") == [None, None, nine_am, ten_am, ten_am]
    assert_columns(
        actual,
        hour_close=[None, None, 10, 13, 13],
        hour_ema_3=[None, None, 10, 12, 12],
        signal=[False, False, False, True, False],
    )


def test_candle_pattern_thresholds_are_inclusive(spark):
    candles = [(20.0, 20.0, 10.0, 19), (19.0, 21.0, 19.0, 21), (22.0, 22.0, 19.5, 19.5)]
    rows = [
        bar(MONDAY + i * BAR, **dict(zip(PRICES, candle)))
        for i, candle in enumerate(candles)
    ]
    bars = make_input_df(spark, "ohlc_bars", rows)
    expected_single_patterns = [
        "doji",
        "dragon_fly_doji",
        "bullish_marubozu",
        "bearish_marubozu",
    ]
    assert (
        collect_sorted(patterns.single_candle_patterns(bars), "pattern")
        == expected_single_patterns
    )
    assert collect_sorted(patterns.multi_candle_patterns(bars), "pattern") == [
        "bullish_engulfing",
        "dark_cloud_cover",
    ]


def test_session_vwap_resets_while_pivots_and_anchored_vwap_span_gaps(spark):
    rows = [
        bar(MONDAY, 10, volume=-5),
        bar(MONDAY + BAR, 10),
        bar(MONDAY + 2 * BAR, 14, volume=30),
    ]
    bars = make_input_df(spark, "ohlc_bars", [*rows, bar(MONDAY + 9 * DAY, 20)])
    assert collect_sorted(volume.session_vwap(bars), "session_volume", "vwap") == [
        (0, None),
        (10, 10),
        (40, 13),
        (10, 20),
    ]
    (levels,) = values(sessions.pivot_levels(bars), "pivot_point", "r1", "s2", "cpr_bc")
    assert levels == pytest.approx((38 / 3, 49 / 3, 20 / 3, 12))

    anchors = make_input_df(spark, "ohlc_bars", [bar(MONDAY + 2 * BAR, 0)] * 2)
    assert collect_sorted(
        volume.anchored_vwap(bars, anchors), "anchored_bars", "avwap"
    ) == [(1, 14), (2, 15.5)]


def test_opening_range_breakout_requires_close_strictly_outside_range(spark):
    rows = make_bars_from_closes([10, 12, 11, 13, 8, 20]) + [
        bar(MONDAY + DAY, 10),
        bar(MONDAY + 2 * DAY + 3 * BAR, 10),
    ]
    actual = sessions.opening_range_breakout(make_input_df(spark, "ohlc_bars", rows))
    assert collect_sorted(
        actual, "orb_mid", "direction", "breakout_ts", by="session_date"
    ) == [
        (11, "down", MONDAY + 4 * BAR),
        (10, None, None),
    ]


def test_first_breach_search_spans_months_and_requires_close_strictly_beyond_level(
    spark,
):
    start, step = datetime(2025, 1, 1), 20 * DAY
    bars = make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([10, 9, 12, 30, 9, 15, 8, 11], start, step),
    )
    levels = bars.where("close = 10").selectExpr(
        "symbol",
        "timeframe",
        "series",
        "ts",
        "stack(4, 1, 9D, 1, 1D, 1, 10D, -1, 12D) AS (side, level)",
    )
    assert values(
        find_first_breach(bars, levels),
        "level",
        "breached",
        "end_time",
        "end_close",
        "bars",
        "best_close",
    ) == [
        (1, False, start + 7 * step, 11, 8, 30),
        (9, True, start + 6 * step, 8, 7, 30),
        (10, True, start + step, 9, 2, 10),
        (12, True, start + 3 * step, 30, 4, 9),
    ]


def test_gaps_span_sessions_excluding_non_trading_days_and_20_percent_move_is_not_a_jump(
    spark,
):
    rows = [
        bar(MONDAY + 73 * BAR, 100),
        bar(MONDAY + 3 * DAY + 2 * BAR, 120),
        bar(MONDAY + 3 * DAY + 3 * BAR, 95),
    ]
    bars = make_input_df(spark, "ohlc_bars", rows)
    expected_gap = MONDAY + 74 * BAR, MONDAY + 3 * DAY + BAR, 3
    assert values(find_gaps(bars), "gap_start", "gap_end", "missing_bars") == [
        expected_gap
    ]
    assert values(find_anomalies(bars), "issue", "previous_close") == [("jump", 120)]


def test_reconciliation_uses_latest_rows_and_resampling_check_includes_partial_buckets(
    spark,
):
    stored_bars = make_input_df(spark, "ohlc_bars", make_bars_from_closes([12, 13, 14]))
    versions = enumerate([(0, 99), (0, 12), (1, 15), (7, 1)])
    upstream_rows = [
        make_feed_row(row_id, MONDAY + bar_index * BAR, close)
        for row_id, (bar_index, close) in versions
    ]
    metric_columns = (
        "matching",
        "differing",
        "only_upstream",
        "only_stored",
        "max_close_diff",
    )
    assert values(
        reconcile(make_input_df(spark, "upstream_bars", upstream_rows), stored_bars),
        *metric_columns
    ) == [(1, 1, 1, 1, 2)]

    minute_bars = make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([10, 12], step=BAR / 5, timeframe="1m"),
    )
    diff_columns = "minutes", "open_diff", "high_diff", "low_diff", "volume_diff"
    assert values(
        find_resampling_mismatches(stored_bars.union(minute_bars)), *diff_columns
    ) == [(2, 2, 0, 2, -10)]


def test_pair_zscore_is_null_while_ratio_is_constant(spark):
    bars = make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([2, 2, 4, 0])
        + make_bars_from_closes([1] * 4, symbol="B"),
    )
    base_leg = {"basket_id": 1, "kind": "pair", "series": "spot", "from_ts": MONDAY}
    legs = make_input_df(
        spark,
        "basket_legs",
        [
            {**base_leg, "leg_id": 2, "symbol": "B"},
            {**base_leg, "leg_id": 1, "symbol": "A"},
        ],
    )
    actual = collect_sorted(
        baskets.pair_ratio_zscore(legs, bars, 2, 0.5), "ratio", "zscore", "signal"
    )
    assert actual == [
        (2, None, None),
        (2, None, None),
        (4, pytest.approx(math.sqrt(0.5)), "short"),
    ]


def test_basket_requires_every_leg_within_its_holding_period(spark):
    bars = make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([1, 2, 3, 4])
        + make_bars_from_closes([5, 6, 4, 9], symbol="B"),
    )
    base_leg = {"basket_id": 1, "kind": "options", "series": "spot", "from_ts": MONDAY}
    short_leg = {
        "leg_id": 2,
        "symbol": "B",
        "quantity": -2,
        "from_ts": MONDAY + BAR,
        "to_ts": MONDAY + 3 * BAR,
    }
    legs = make_input_df(
        spark,
        "basket_legs",
        [{**base_leg, "leg_id": 1, "symbol": "A"}, {**base_leg, **short_leg}],
    )
    assert collect_sorted(
        baskets.option_basket_premium(legs, bars), "combined_premium"
    ) == [-10, -5]
    signals = collect_sorted(
        baskets.basket_signal(legs, bars), "legs_quoted", "legs_long", "signal"
    )
    assert signals == [(1, 0, False), (2, 2, True), (2, 1, False), (1, 1, False)]


def test_webhook_trades_fill_at_next_open_and_ignore_redundant_signals(spark):
    kinds = ["exit", " Entry", "entry", "exit", "entry"]
    signal_rows = [
        {
            "signal_id": i,
            "provider": "p",
            "symbol": "A",
            "kind": kind,
            "fired_at": MONDAY + i * BAR,
        }
        for i, kind in enumerate(kinds)
    ]
    bars = make_input_df(
        spark, "ohlc_bars", make_bars_from_closes([10, 11, 12, 13, 17, 18])
    )
    trades = webhooks.build_signal_trades(
        make_input_df(spark, "external_signals", signal_rows * 2), bars
    )
    assert values(
        trades, "entry_signal_id", "exit_signal_id", "entry_price", "pnl"
    ) == [(1, 3, 12, 5)]


def test_excursions_exclude_entry_bar_and_use_earliest_extreme(spark):
    bars = make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([1000, 1000, 1009, 1009, 989], step=DAY),
    )
    runs = validate(
        make_input_df(
            spark,
            "backtest_requests",
            [make_request(1, rule("close", "greater_than", 0.0))],
        ),
        RUN_DATE,
    )
    signal_days = build_signal_days(bars, runs, ["request_id"], also=["high", "low"])
    actual = results.excursions(
        build_ledger(
            signal_days, follow_signal(), detailed=True, listing=["high", "low"]
        )
    ).first()
    assert (actual.entry_high, actual.bars_held, actual.best_ts, actual.overnight) == (
        1001,
        3,
        MONDAY + 2 * DAY,
        True,
    )
    assert (actual.best_pct, actual.worst_pct) == pytest.approx((1, -1.2))
