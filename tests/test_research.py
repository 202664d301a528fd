import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from barspark.functions.columns import named_columns
from barspark.research import correlation, direction, queries, regimes
from barspark.research.distributions import compute_return_quantiles
from barspark.schemas import SERIES_KEY
from barspark.sources.inputs import read_bars, filter_spot_bars
from tests.support import (
    MONDAY,
    assert_same_rows,
    bar,
    make_bars_from_closes,
    make_input_df,
    records,
    values,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def test_return_quantiles_are_within_rank_error_tolerance(spark, awkward_dir):
    rng = random.Random(4)
    long_series = make_input_df(
        spark,
        "ohlc_bars",
        make_bars_from_closes([rng.uniform(90, 110) for _ in range(30_000)]),
    )
    bars = read_bars(spark, awkward_dir).unionByName(long_series)
    closes = defaultdict(list)
    for row in records(bars.orderBy("ts")):
        closes[tuple(row[name] for name in SERIES_KEY)].append(row["close"])
    returns = {
        key: sorted(100 * (b / a - 1) for a, b in pairwise(series) if a > 0)
        for key, series in closes.items()
    }

    actual = {
        tuple(row[name] for name in SERIES_KEY): row
        for row in records(compute_return_quantiles(bars))
    }
    assert {key: row["return_count"] for key, row in actual.items()} == {
        k: len(v) for k, v in returns.items() if v
    }
    for key, row in actual.items():
        count = row["return_count"]
        for percentile in (1, 5, 50, 95, 99):
            ranks = 1 + np.flatnonzero(
                abs(np.array(returns[key]) - row[f"p{percentile:02d}"]) < 1e-9
            )
            assert abs(ranks - percentile / 100 * count).min() <= 0.002 * count + 1


@pytest.mark.parametrize("block_symbols", [4, 1000])
def test_blocked_correlation_matches_pandas_on_unaligned_histories(
    spark, block_symbols
):
    rng = np.random.default_rng(5)
    factors, rows = rng.normal(0, 0.01, (3, 700)), []
    for i in range(18):
        closes = 100 * np.cumprod(1 + factors[i % 3] + rng.normal(0, 0.004, 700))
        start, end = sorted(rng.integers(0, 700, 2))
        rows += [
            row
            for row in make_bars_from_closes(closes, step=HOUR, symbol=f"S{i}")[
                start:end
            ]
            if rng.random() > 0.1
        ]

    hourly_closes = (
        pd.DataFrame(rows)
        .pivot(index="ts", columns="symbol", values="close")
        .asfreq("h")
    )
    returns = hourly_closes / hourly_closes.shift() - 1
    matrix = returns.corr(min_periods=18)
    common_hours = returns.notna().T.astype(int) @ returns.notna()
    expected = [
        {
            "symbol_a": a,
            "symbol_b": b,
            "common_hours": int(common_hours[a][b]),
            "correlation": float(matrix[a][b]),
        }
        for a in matrix
        for b in matrix
        if a < b and matrix[a][b] >= 0.85
    ]
    assert len(expected) > 5
    assert_same_rows(
        correlation.correlated_pairs(
            make_input_df(spark, "ohlc_bars", rows), block_symbols=block_symbols
        ),
        expected,
    )


def test_history_tiles_separate_disjoint_periods_and_have_bounded_size(spark):
    starts = {
        f"{era}{i}": MONDAY - years * 365 * DAY
        for years, era in enumerate("ABC")
        for i in range(32)
    }
    rows = [
        row
        for symbol, start in starts.items()
        for row in make_bars_from_closes(range(1, 66), start, HOUR, symbol=symbol)
    ]
    tiled_df = correlation.build_history_tiles(
        make_input_df(spark, "ohlc_bars", rows),
        18,
        block_symbols=1000,
        block_points=512,
    )
    tile_stats = tiled_df.groupBy("left_block", "right_block").agg(
        *named_columns(
            eras="count(DISTINCT left(symbol, 1))", points="sum(size(history))"
        )
    )
    assert (
        set(values(tile_stats, "eras")) == {1}
        and max(values(tile_stats, "points")) <= 4 * 512
    )
    assert tiled_df.count() <= 4 * len(starts)


def test_direction_model_beats_baseline_on_holdout_and_can_be_reloaded(spark, tmp_path):
    rng = random.Random(6)
    drift = 0.0
    closes = [1000.0]
    for _ in range(6000):
        drift = 0.9 * drift + rng.gauss(0, 0.2)
        closes.append(closes[-1] + drift)
    bars = make_input_df(spark, "ohlc_bars", make_bars_from_closes(closes))
    test_start = datetime(2025, 6, 16)
    scored_df = direction.train_direction_model(bars, test_start, str(tmp_path))

    report = {
        row.sample: row
        for row in spark.read.json(str(tmp_path / "log_loss.json")).collect()
    }
    assert all(
        report[sample].log_loss < report[sample].baseline_log_loss - 0.1
        for sample in ("train", "test")
    )
    model = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert_same_rows(
        direction.score(direction.build_labelled_examples(bars, test_start), model),
        scored_df,
    )

    train_only_df = direction.train_direction_model(
        bars.where("day(ts) < 16"), test_start, str(tmp_path / "again")
    )
    assert_same_rows(train_only_df, scored_df.where("sample = 'train'"), tolerance=1e-4)


def test_every_bar_with_six_later_bars_in_session_is_labelled_and_scored(
    spark, awkward_dir
):
    sessions = defaultdict(list)
    for row in records(filter_spot_bars(read_bars(spark, awkward_dir)).orderBy("ts")):
        sessions[row["symbol"], row["ts"].date()].append(row)
    expected = [
        (
            row["symbol"],
            row["ts"],
            "train" if row["ts"] < datetime(2025, 7, 1) else "test",
            future_row["close"] > row["close"],
        )
        for rows in sessions.values()
        for row, future_row in zip(rows, rows[6:])
    ]
    scored_df = queries.direction_model(spark, awkward_dir)
    assert values(scored_df, "symbol", "ts", "sample", "label") == sorted(expected)
    assert all(0 < probability < 1 for probability in values(scored_df, "probability"))


def test_direction_model_is_neutral_without_training_rows(spark, tmp_path):
    bars = make_input_df(spark, "ohlc_bars", make_bars_from_closes(range(1, 9)))
    assert values(
        direction.train_direction_model(bars, MONDAY, str(tmp_path)), "probability"
    ) == [0.5, 0.5]


def assert_good_clustering(regimes_pdf):
    points = regimes_pdf[["return_pct", "range_pct"]].to_numpy()
    labels = regimes_pdf["regime"].to_numpy()
    assert sorted(set(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [points[labels == regime].mean(axis=0) for regime in (1, 2, 3, 4)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(points)), labels - 1]
    assert (sq_errors <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.97
    quartiles = np.array_split(points[np.argsort(points[:, 0])], 4)
    assert (
        sq_errors.sum()
        <= sum(
            ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
        )
        + 1e-9
    )
    return centroids


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_regime_clustering_converges_and_saves_centroids(
    spark, request, warehouse, folder
):
    bars = filter_spot_bars(read_bars(spark, request.getfixturevalue(folder)))
    table = warehouse.table("centres")
    regimes_df = regimes.assign_session_regimes(bars, table)
    centroids = assert_good_clustering(regimes_df.toPandas())
    np.testing.assert_allclose(
        table.read().orderBy("regime").select("return_pct", "range_pct").collect(),
        centroids,
    )

    bars_pdf = bars.toPandas().sort_values("ts")
    expected = [
        {
            "symbol": symbol,
            "session_date": date,
            "return_pct": float(
                np.clip(100 * (day.close.iloc[-1] / day.open.iloc[0] - 1), -10, 10)
            ),
            "range_pct": float(
                np.clip(
                    100 * (day.high.max() - day.low.min()) / day.open.iloc[0], 0, 10
                )
            ),
        }
        for (symbol, date), day in bars_pdf.groupby(["symbol", bars_pdf.ts.dt.date])
        if day.open.iloc[0] > 0
    ]
    assert_same_rows(regimes_df.drop("regime"), expected)


def test_all_regimes_are_assigned_when_most_sessions_are_identical(spark, warehouse):
    def assign_regimes(highs):
        bars = make_input_df(
            spark,
            "ohlc_bars",
            [bar(MONDAY + n * DAY, 100, high=high) for n, high in enumerate(highs)],
        )
        return regimes.assign_session_regimes(bars, warehouse.table("centres"))

    assert_good_clustering(
        assign_regimes([101.0] * 300 + [102.0, 103.0, 105.0]).toPandas()
    )
    assert values(assign_regimes([101.0, 101.0, 104.0]), "regime") == [1, 1, 2]
    assert assign_regimes([]).isEmpty()
