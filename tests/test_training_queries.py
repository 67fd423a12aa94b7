"""Queries that fit a model have no fixed result, so these tests check invariants and accuracy."""

import math

import numpy as np
import pytest

from riskgauge.columns import (
    ALL_FEATURES,
    DAY_KEY,
    MARKET_FEATURES,
    PROBABILITY_COLUMNS,
    RISK_NAMES,
)
from riskgauge.plans import regimes_sql, training
from riskgauge.plans.bars_sql import BARS_CLEAN
from riskgauge.plans.features_sql import SYMBOL_WINDOW, features_sql_for
from tests.support import assert_same_rows, run_sql

LABELLED_DAY_COLUMNS = [*DAY_KEY, "risk_label"]


@pytest.fixture(scope="module")
def frame(sample_dir):
    return run_sql(regimes_sql.TRAINING_FRAME, sample_dir)


@pytest.fixture(scope="module")
def folds(sample_dir):
    return (
        run_sql(regimes_sql.WALK_FORWARD_FOLDS, sample_dir)
        .to_pandas()
        .sort_values("fold")
    )


def run(query, spark, data_dir, expected_days=None):
    result = query(spark, data_dir).toArrow()
    if expected_days is not None:
        assert_same_rows(
            result.select(LABELLED_DAY_COLUMNS),
            expected_days.select(LABELLED_DAY_COLUMNS),
        )
    return result.to_pandas()


def accuracy(predictions, prediction_col: str = "prediction") -> float:
    return (predictions[prediction_col] == predictions["risk_label"]).mean()


def assert_consistent_probabilities(predictions) -> None:
    probabilities = predictions[list(PROBABILITY_COLUMNS)].to_numpy()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities >= 0).all() and (
        probabilities.argmax(axis=1) == predictions["prediction"]
    ).all()


def test_pooled_model(spark, sample_dir, frame):
    predictions = run(training.train_risk_classifier, spark, sample_dir, frame)
    assert_consistent_probabilities(predictions)
    assert accuracy(predictions) > 0.58 and set(predictions["rounds"]) == {
        training.TRIAL_SETTINGS.rounds
    }
    assert predictions.groupby("risk_label")["p_high"].mean().is_monotonic_increasing


def test_per_symbol_models(spark, sample_dir, frame):
    predictions = run(training.per_symbol_models, spark, sample_dir, frame)
    assert_consistent_probabilities(predictions)
    assert accuracy(predictions) > 0.7


def test_walk_forward_validation_matches_training_job(spark, sample_dir, frame, folds):
    cv_scores = run(training.walk_forward_cv, spark, sample_dir).sort_values("fold")
    size_columns = ["fold", "train_rows", "valid_rows"]
    assert (
        cv_scores[size_columns].values.tolist() == folds[size_columns].values.tolist()
    )
    np.testing.assert_allclose(cv_scores["mean_accuracy"], cv_scores["accuracy"].mean())
    assert (
        cv_scores["accuracy"].mean() > 0.55
        and (cv_scores["logloss"] < math.log(3)).all()
    )

    predictions = run(training.train_evaluate_job, spark, sample_dir, frame)
    is_train_only = predictions["trade_date"] < folds["valid_start"].min()
    assert predictions["fold"].isna().equals(is_train_only)
    assert predictions["cv_prediction"].isna().equals(is_train_only)
    fold_accuracies = [
        accuracy(group, "cv_prediction") for _, group in predictions.groupby("fold")
    ]
    np.testing.assert_allclose(fold_accuracies, cv_scores["accuracy"])
    assert accuracy(predictions) > 0.58


def test_walk_forward_validation_with_all_eight_features(
    spark, sample_dir, frame, folds
):
    predictions = run(training.feature_list_training_job, spark, sample_dir, frame)
    out_of_fold = predictions.dropna()
    assert list(out_of_fold.groupby("fold").size()) == list(folds["valid_rows"])
    assert predictions["cv_p_high"].isna().equals(predictions["fold"].isna())
    assert set(predictions["feature_count"]) == {8}
    assert (
        accuracy(out_of_fold, "cv_prediction") > 0.55 and accuracy(predictions) > 0.58
    )
    assert out_of_fold.groupby("risk_label")["cv_p_high"].mean().is_monotonic_increasing


def test_loss_curve(spark, sample_dir, folds):
    curve = run(training.boosting_loss_curve, spark, sample_dir).sort_values(
        "boost_round"
    )
    size_columns = ["train_rows", "valid_rows"]
    assert list(curve["boost_round"]) == list(range(training.TRIAL_SETTINGS.rounds + 1))
    assert (curve[size_columns].values == folds[size_columns].values[-1]).all()
    assert (curve["train_logloss"].diff().dropna() < 0).all()
    assert (curve[["train_logloss", "valid_logloss"]].iloc[-1] < 1.02).all()


def test_model_reuse(spark, sample_dir, frame):
    runs = run(training.fit_or_load, spark, sample_dir).sort_values("run_no")
    assert list(runs["reason"]) == ["no_model", "cached", "features_changed", "forced"]
    assert list(runs["trained"]) == [True, False, True, True]
    assert list(runs["feature_count"]) == [3, 3, 8, 8] and set(runs["scored_rows"]) == {
        len(frame)
    }
    metrics = runs[["accuracy", "mean_p_high"]].values
    np.testing.assert_allclose(metrics[0], metrics[1], rtol=1e-13)
    assert (runs["accuracy"] > 0.58).all()


def test_sentiment_ablation(spark, sample_dir, folds):
    predictions = run(training.sentiment_ablation, spark, sample_dir)
    last_fold = folds.iloc[-1]
    assert (len(predictions), predictions["trade_date"].min()) == (
        last_fold["valid_rows"],
        last_fold["valid_start"],
    )
    for feature_set in ("market", "full"):
        assert accuracy(predictions, f"{feature_set}_prediction") > 0.55


def test_boosted_model_is_competitive_with_baselines(spark, sample_dir, folds):
    metrics = run(training.baseline_comparison, spark, sample_dir).set_index(
        "model_name"
    )
    assert list(metrics["scored_rows"]) == [folds["valid_rows"].iloc[-1]] * 3
    assert (metrics["accuracy"] > 0.5).all() and (
        metrics["logloss"] < math.log(3)
    ).all()
    assert metrics["accuracy"]["boosted_trees"] > metrics["accuracy"].max() - 0.05
    assert metrics["logloss"]["boosted_trees"] < metrics["logloss"].min() + 0.05
    assert metrics["rounds"].dropna().to_dict() == {
        "boosted_trees": training.CONVERGED_SETTINGS.rounds
    }


def test_trained_model_attributions(spark, sample_dir, frame):
    attributions = run(training.trained_model_attributions, spark, sample_dir, frame)
    shapley_values = attributions[[f"shapley_{name}" for name in MARKET_FEATURES]]
    np.testing.assert_allclose(
        attributions["base_value"] + shapley_values.sum(axis=1),
        attributions["margin"],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        attributions["base_value"], attributions["margin"].mean(), atol=1e-12
    )
    assert shapley_values.abs().mean().idxmax() == "shapley_atr_norm"
    assert attributions.groupby("risk_label")["margin"].mean().is_monotonic_increasing


def test_holdout_crisis_backtest(spark, sample_dir, frame):
    lead_times = run(training.holdout_crisis_backtest, spark, sample_dir)
    assert sorted(lead_times["symbol"]) == sorted(frame["symbol"].unique().to_pylist())
    assert lead_times.dropna(subset="actual_start")["first_signal"].notna().mean() > 0.7
    assert lead_times["lead_days"].notna().equals(lead_times["outcome"] == "measured")


def test_out_of_fold_lead_times_use_only_validation_days(spark, sample_dir, folds):
    lead_times = run(training.walk_forward_lead_time, spark, sample_dir)
    expected = run_sql(
        f"""SELECT count(*) FROM ({regimes_sql.TRAINING_FRAME})
        JOIN crisis_windows ON trade_date BETWEEN start_date AND end_date
        WHERE trade_date >= '{folds["valid_start"].min()}'""",
        sample_dir,
    )
    assert lead_times["scored_days"].sum() == expected[0][0].as_py()
    assert lead_times.dropna(subset="actual_start")["first_signal"].notna().mean() > 0.6


def test_daily_risk_job_with_training(spark, sample_dir):
    latest_sql = f"""FROM ({regimes_sql.TRAINING_FRAME})
        QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""
    predictions = run(
        training.daily_risk_job, spark, sample_dir, run_sql(latest_sql, sample_dir)
    )
    assert_consistent_probabilities(predictions)
    assert list(predictions["verdict"]) == [
        RISK_NAMES[k] for k in predictions["prediction"]
    ]
    assert (
        set(predictions["top_feature"]) <= set(ALL_FEATURES)
        and (predictions["train_accuracy"] > 0.58).all()
    )


def test_crisis_study_uses_only_data_from_study_period(spark, sample_dir):
    bars_sql = f"FROM ({BARS_CLEAN}) WHERE year(trade_date) < 2024"
    labelled_sql = regimes_sql.labelled(features_sql_for(bars_sql))
    expected = run_sql(
        f"FROM ({labelled_sql}) QUALIFY row_number() OVER ({SYMBOL_WINDOW}) > 1",
        sample_dir,
    )
    predictions = run(training.crisis_study_job, spark, sample_dir, expected)
    assert sorted(predictions["close_price"]) == sorted(
        expected["close_price"].to_pylist()
    )
    assert accuracy(predictions) > 0.65 and set(predictions["sentiment_neg_prob"]) == {
        0
    }
    assert (predictions["p_high"][predictions["prediction"] == 2] >= 1 / 3).all()


@pytest.mark.parametrize(
    "query", [training.train_risk_classifier, training.per_symbol_models]
)
def test_all_edge_case_series_are_scored(spark, awkward_dir, query):
    expected = run_sql(regimes_sql.TRAINING_FRAME, awkward_dir)
    assert_consistent_probabilities(run(query, spark, awkward_dir, expected))
