import json
import timeit

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barspark.functions.recurrences import trailing_windows
from barspark.functions.windows import (
    rolling_deviation,
    rolling_extreme,
    rolling_linear_mean,
    rolling_mean,
    rolling_peak_age,
    rolling_sum,
)

ticks = st.one_of(
    st.integers(-400_000, 400_000).map(lambda count: count / 20),
    st.sampled_from([80.1, np.nan]),
)

AGGREGATES = {
    rolling_mean: np.mean,
    rolling_sum: np.sum,
    rolling_linear_mean: lambda windows, axis: np.average(
        windows, axis, np.arange(windows.shape[axis]) + 1
    ),
    rolling_peak_age: lambda windows, axis: np.where(
        np.isnan(windows).any(axis), np.nan, windows[:, ::-1].argmax(axis)
    ),
    rolling_deviation: lambda windows, axis: np.std(windows, axis, ddof=1),
    lambda *args: rolling_extreme(np.maximum, *args): np.max,
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(ticks, min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(2, 12),
)
def test_chunked_rolling_aggregates_match_numpy_reference(chunks, window_size):
    windows = trailing_windows(np.concatenate(chunks), window_size, {}, "values")
    for rolling_fn, reference_fn in AGGREGATES.items():
        state, outputs = {}, []
        for chunk in chunks:
            outputs.append(rolling_fn(np.array(chunk), window_size, state, "values"))
            state = json.loads(json.dumps(state))
        np.testing.assert_allclose(
            np.concatenate(outputs), reference_fn(windows, axis=1), atol=1e-9
        )


def test_rolling_stats_are_numerically_stable_with_outlier_and_large_offset():
    closes = 1e9 + np.random.default_rng(0).integers(-9, 10, 60_000) / 20
    closes[10_500], closes[45_000:] = 1e15, 1e9 + 0.05
    means, deviations = (
        rolling_fn(closes, 9999, {}, "closes")
        for rolling_fn in (rolling_mean, rolling_deviation)
    )
    for end in (10_499, 20_499, 29_996, 29_997, 50_000):
        window = closes[end - 9998 : end + 1] - 1e9
        assert means[end] - 1e9 == pytest.approx(window.mean(), abs=1e-6)
        assert deviations[end] == pytest.approx(window.std(ddof=1), abs=1e-9)
    assert (means[-1], deviations[-1]) == (closes[-1], 0)


def test_rolling_deviation_runtime_is_roughly_independent_of_window_size():
    closes = np.random.default_rng(0).random(250_000)

    def measure_runtime(window_size):
        return min(
            timeit.repeat(
                lambda: rolling_deviation(closes, window_size, {}, "closes"),
                number=1,
                repeat=9,
            )
        )

    assert measure_runtime(9999) < 5 * measure_runtime(20)
