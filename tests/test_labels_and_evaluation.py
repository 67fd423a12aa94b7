from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from riskgauge.columns import DAY_KEY, MARKET_FEATURES
from riskgauge.operators import evaluation, folds, frames, labels, reports
from riskgauge.operators.backtest import period_lead_times
from riskgauge.plans import features_sql, regimes
from tests.awkward_tables import weekdays
from tests.support import run_sql, collect_sorted_tuples

DAYS = weekdays(date(2020, 1, 1), 400)


def series(spark, column: str, values):
    return spark.createDataFrame(
        [("A", day, value) for day, value in zip(DAYS, values)],
        ["symbol", "trade_date", column],
    )


@pytest.mark.parametrize("last", [50, 100, 150, 300])
def test_value_at_threshold_gets_higher_class(spark, last):
    labelled_df = labels.with_risk_label(
        series(spark, "rv_21", [n / 7 for n in range(last + 1)])
    )
    low_count = -(-33 * last // 100)
    below_high_count = -(-66 * last // 100)
    expected_counts = [
        (0, low_count),
        (1, below_high_count - low_count),
        (2, last + 1 - below_high_count),
    ]
    assert (
        collect_sorted_tuples(labelled_df.groupBy("risk_label").count())
        == expected_counts
    )


def test_constant_volatility_is_labelled_high_risk(spark):
    labelled_df = labels.with_risk_label(series(spark, "rv_21", [0.1] * 8))
    assert set(collect_sorted_tuples(labelled_df, "risk_label")) == {(2,)}


def test_training_frame_preserves_existing_labels(spark):
    labelled_df = series(spark, "risk_label", [2, 0, 1])
    features_df = labelled_df.selectExpr("*", "double(day(trade_date)) AS f")
    assert collect_sorted_tuples(
        frames.training_frame(features_df, ["f"]), "f", "risk_label"
    ) == [(1, 0), (2, 1)]


@pytest.mark.parametrize("dropped", [[], ["risk_label"]])
def test_summary_contains_latest_training_frame_row(spark, dropped):
    rows = [("A", DAYS[n], 1.0 * n, 2.0, 3.0, n % 4 / 10, n % 3) for n in range(9)]
    rows += [
        ("A", DAYS[9], 9.0, None, 3.0, 0.3, None),
        ("A", DAYS[10], 0.0, 0.0, 0.0, 0.1, 1),
    ]
    rows += [("single", DAYS[0], 1.0, 2.0, 3.0, 0.1, 0)]
    columns = [*DAY_KEY, *MARKET_FEATURES, "rv_21", "risk_label"]
    features_df = spark.createDataFrame(rows, columns).drop(*dropped)
    latest_df = reports.get_latest_frame_rows(
        reports.summarize_instruments(features_df)
    )
    assert (
        collect_sorted_tuples(latest_df)
        == collect_sorted_tuples(frames.training_frame(features_df))[-1:]
    )


def test_training_frame_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="ema_signal, atr_norm, rv_21"):
        frames.training_frame(series(spark, "volume_z", [1.0]))


def test_twenty_dates_yield_three_day_validation_windows(spark):
    cv_folds = folds.collect_folds(series(spark, "x", range(20)))
    assert [DAYS.index(fold.valid_start) for fold in cv_folds] == [5, 8, 11, 14, 17]
    assert cv_folds[-1] == (5, DAYS[16], DAYS[17], DAYS[19], 17, 3)


@pytest.mark.parametrize("dates", [0, 5])
def test_collect_folds_raises_on_too_few_dates(spark, dates):
    with pytest.raises(SparkRuntimeException, match=f"at least 6 dates, found {dates}"):
        folds.collect_folds(series(spark, "x", range(9)).where(f"x < {dates}"))


def test_class_weights_are_inversely_proportional_to_frequency(spark):
    weights_df = folds.class_weights(
        series(spark, "risk_label", [0, 0, 0, 1, 1, 2]), []
    )
    assert [row[3] for row in collect_sorted_tuples(weights_df)] == pytest.approx(
        [2 / 3, 1, 2]
    )


def test_confusion_matrix_and_classification_report(spark):
    pairs = zip([0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 0, 0])
    scored_df = spark.createDataFrame(pairs, "risk_label int, prediction int")
    matrix_df = evaluation.confusion_matrix(scored_df)
    assert [n for *_, n in collect_sorted_tuples(matrix_df)] == [
        1,
        1,
        0,
        0,
        2,
        0,
        2,
        0,
        0,
    ]
    report = {
        line: metrics
        for line, *metrics in collect_sorted_tuples(
            evaluation.classification_report(matrix_df)
        )
    }
    assert report["Low Risk"] == pytest.approx([1 / 3, 0.5, 0.4, 2])
    assert report["High Risk"] == [0, 0, 0, 2]
    assert report["accuracy"] == [0.5, 0.5, 0.5, 6]
    assert report["macro avg"] == pytest.approx([1 / 3, 0.5, 0.4, 6])


def test_lead_time_outcomes(spark):
    friday = date(2020, 2, 21)
    monday = date(2020, 2, 24)
    rows = [
        ("early", friday, 1, 2),
        ("early", monday, 2, 2),
        ("late", friday, 2, 1),
        ("late", monday, 2, 2),
        ("missed", friday, 2, 0),
        ("outside", date(2020, 3, 24), 2, 2),
        ("spurious", date(2020, 3, 23), 0, 2),
    ]
    scored_df = spark.createDataFrame(
        rows, ["symbol", "trade_date", "risk_label", "prediction"]
    )
    assert collect_sorted_tuples(
        period_lead_times(scored_df), "symbol", "outcome", "lead_days"
    ) == [
        ("early", "measured", 3),
        ("late", "measured", -3),
        ("missed", "no_signal", None),
        ("outside", "no_data", None),
        ("spurious", "no_regime", None),
    ]


def test_approx_thresholds_are_within_rank_error(spark, sample_dir):
    sql = f"SELECT year(trade_date)::TEXT AS year, rv_21 FROM ({features_sql.MARKET_FEATURES})"
    exact_pdf = run_sql(sql, sample_dir).to_pandas()
    estimates = collect_sorted_tuples(regimes.approx_risk_thresholds(spark, sample_dir))
    assert {period for period, *_ in estimates} == {"all", *exact_pdf["year"]}
    for period, count, *thresholds in estimates:
        values = (
            exact_pdf["rv_21"]
            if period == "all"
            else exact_pdf["rv_21"][exact_pdf["year"] == period]
        )
        assert count == len(values)
        for quantile, threshold in zip(labels.CUT_QUANTILES, thresholds):
            assert (values < threshold - 1e-9).sum() <= (quantile + 0.001) * count + 1
            assert (values <= threshold + 1e-9).sum() >= (quantile - 0.001) * count - 1
