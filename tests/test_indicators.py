import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgauge.columns import OHLCV_COLUMNS, DAY_KEY, INDICATORS
from riskgauge.functions.series import SeriesSpec
from riskgauge.jobs.market import RAW_BAR_SCHEMA
from riskgauge.operators.bars import trailing_years_range
from riskgauge.operators.indicators import (
    FEATURE_SCHEMA,
    WARM_UP_ROWS,
    compute_incremental_features,
    market_features,
    compute_trend_flags,
    with_indicators,
)
from riskgauge.operators.rows import with_exponential_means
from riskgauge.plans.bars import bars_history
from tests.awkward_tables import random_walk, weekdays
from tests.support import assert_same_rows, collect_sorted_tuples

DAYS = weekdays(date(2000, 1, 3), 4400)
NUMBERED_SERIES = SeriesSpec(keys=("key",), order="n")


def make_bars_df(spark, bars):
    pdf = pd.DataFrame(
        [["A", *bar] for bar in bars], columns=[*DAY_KEY, *OHLCV_COLUMNS]
    )
    return spark.createDataFrame(pdf, RAW_BAR_SCHEMA)


def make_rising_bars(length: int) -> list[list]:
    closes = [100 * 1.01**n for n in range(length)]
    return [
        [DAYS[n], c, 1.02 * c, 0.98 * c, c, 1000.0 + 10 * n]
        for n, c in enumerate(closes)
    ]


def make_numbered_df(spark, values):
    pdf = pd.DataFrame(
        {"key": 1, "n": range(len(values)), "x": np.array(values, float)}
    )
    return spark.createDataFrame(pdf)


def compute_ema(spark, values, **spans) -> pd.DataFrame:
    ema_df = with_exponential_means(
        make_numbered_df(spark, values), "x", spans, NUMBERED_SERIES
    )
    return ema_df.orderBy("n").toPandas()


def test_first_feature_row_matches_hand_computed_values(spark):
    (row,) = collect_sorted_tuples(
        market_features(make_bars_df(spark, make_rising_bars(22))), *INDICATORS
    )
    expected = (
        0.01,
        0.045826,
        117.472241,
        114.526434,
        2.945807,
        1.605793,
        4.624547,
        0.037525,
    )
    assert row == pytest.approx(expected, abs=1e-6)


def test_no_features_during_warm_up(spark):
    assert market_features(make_bars_df(spark, make_rising_bars(21))).isEmpty()


def test_ema_is_normalized_by_sum_of_weights(spark):
    result = compute_ema(spark, [1, 2, 3, 4], mean=3)
    assert list(result["mean"]) == pytest.approx(
        [1, 1.666667, 2.428571, 3.266667], abs=1e-6
    )
    assert list(result.columns) == ["key", "n", "x", "mean"]


def test_ema_matches_pandas_across_many_blocks(spark):
    values = 1e4 * np.exp(np.random.default_rng(1).normal(0, 0.02, 12_000).cumsum())
    spans = {"fast": 2, "medium": 12, "slow": 26, "slowest": 400}
    result = compute_ema(spark, values, **spans)
    for name, span in spans.items():
        np.testing.assert_allclose(
            result[name], result["x"].ewm(span=span).mean(), rtol=1e-12
        )


@pytest.mark.parametrize("scale", [1e-100, 1e100])
def test_ema_preserves_precision_at_extreme_scales(spark, scale):
    values = scale * np.random.default_rng(2).uniform(1, 2, 3000)
    result = compute_ema(spark, values, mean=12)
    np.testing.assert_allclose(
        result["mean"], result["x"].ewm(span=12).mean(), rtol=1e-12
    )


def test_ema_of_constant_series_is_exact(spark):
    result = compute_ema(spark, [0.1] * 10_000, mean=3)
    assert set(result["mean"]) == {0.1}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.integers(0, 3).map(lambda v: 1e9 + v * 1e3), min_size=25, max_size=40
    ),
    rows=st.sampled_from([2, 7, 20]),
)
def test_rolling_zscore_matches_numpy_reference(spark, values, rows):
    zscore_df = make_numbered_df(spark, values).withColumn(
        "z", NUMBERED_SERIES.rolling_zscore("x", rows)
    )
    result = zscore_df.orderBy("n").toPandas()
    expected = [np.nan] * (rows - 1)
    for window in np.lib.stride_tricks.sliding_window_view(values, rows):
        stddev = window.std(ddof=1)
        expected.append((window[-1] - window.mean()) / stddev if stddev else np.nan)
    np.testing.assert_allclose(result["z"].astype(float), expected, atol=1e-8)


def test_constant_volume_zscore_is_null_and_forward_filled_in_features(spark):
    bars = make_rising_bars(47)
    for bar in bars[22:]:
        bar[5] = 0.3
    raw = collect_sorted_tuples(
        with_indicators(make_bars_df(spark, bars)), "trade_date", "volume_z"
    )
    filled = collect_sorted_tuples(
        market_features(make_bars_df(spark, bars)), "trade_date", "volume_z"
    )
    assert [z is None for _, z in raw] == [True] * 19 + [False] * 22 + [True] * 6
    assert {z for _, z in filled[-7:]} == {raw[40][1]}


@pytest.mark.parametrize(
    ("zero_closes", "volume_moves_on"),
    [([], 1), ([], 35), ([], None), (range(16), 3), ([21], 21)],
)
def test_features_start_once_every_indicator_has_been_non_null(
    spark, zero_closes, volume_moves_on
):
    bars = make_rising_bars(45)
    for n, bar in enumerate(bars):
        bar[4] *= n not in zero_closes
        bar[5] = 6.0 if n == volume_moves_on else 5.0
    unfilled_pdf = (
        with_indicators(make_bars_df(spark, bars)).orderBy("trade_date").toPandas()
    )
    expected = unfilled_pdf[list(INDICATORS)].astype(float).ffill().dropna()
    features_pdf = (
        market_features(make_bars_df(spark, bars)).orderBy("trade_date").toPandas()
    )
    np.testing.assert_array_equal(features_pdf[list(INDICATORS)], expected)


def test_features_have_no_lookahead(spark):
    bars = random_walk(random.Random(2), DAYS[:90])
    all_rows = collect_sorted_tuples(
        market_features(make_bars_df(spark, bars).repartition(5))
    )
    assert (
        collect_sorted_tuples(market_features(make_bars_df(spark, bars[:60])))
        == all_rows[: 60 - WARM_UP_ROWS]
    )


@pytest.mark.parametrize("cut", [42, 2075, 4200])
def test_incremental_features_match_full_recompute(spark, cut):
    bars = random_walk(random.Random(3), DAYS)
    for bar in bars[4150:4230]:
        bar[5] = 7.0
    empty_df = spark.createDataFrame([], f"{FEATURE_SCHEMA}, bar_no int")
    initial_df = compute_incremental_features(empty_df, make_bars_df(spark, bars[:cut]))
    lookback_df = initial_df.where(f"bar_no > {cut - WARM_UP_ROWS}")
    incremental_df = compute_incremental_features(
        lookback_df, make_bars_df(spark, bars[cut:])
    ).drop("bar_no")
    date_filter = f"trade_date >= '{DAYS[cut]}'"
    assert_same_rows(
        incremental_df.where(date_filter),
        market_features(make_bars_df(spark, bars)).where(date_filter),
    )


def test_touching_zero_without_sign_change_is_not_a_crossover(spark):
    signals = [0.0, 1.0, 1e-8, 1.0, 0.0, -1.0, -2.0, 3.0]
    rows = [("A", day, signal, 100.0) for day, signal in zip(DAYS, signals)]
    flags_df = compute_trend_flags(
        spark.createDataFrame(rows, [*DAY_KEY, "ema_signal", "ema26"])
    )
    assert [row[2] for row in collect_sorted_tuples(flags_df)] == [
        0,
        1,
        0,
        1,
        0,
        -1,
        -1,
        1,
    ]
    assert [n for n, row in enumerate(collect_sorted_tuples(flags_df)) if row[3]] == [
        5,
        7,
    ]


def test_trailing_years_range_ends_day_after_given_date():
    assert trailing_years_range(date(2025, 12, 31)) == (
        date(2016, 1, 1),
        date(2026, 1, 1),
    )
    assert trailing_years_range(date(2024, 2, 28), 1) == (
        date(2023, 3, 1),
        date(2024, 2, 29),
    )


def test_bars_history_filters_by_date_range_and_symbols(spark, awkward_dir):
    date_range = date(2020, 3, 2), date(2020, 3, 4)
    history_df = bars_history(
        spark, awkward_dir, date_range, symbols=["PLAIN", "absent"]
    )
    assert collect_sorted_tuples(history_df, "symbol", "trade_date") == [
        ("PLAIN", date(2020, 3, d)) for d in (2, 3)
    ]
