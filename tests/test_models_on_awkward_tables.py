"""Check row coverage and invariants on edge-case tables for queries with no fixed result."""

import math
from datetime import date

import numpy as np
import pytest

from riskgauge.columns import DAY_KEY, MARKET_FEATURES
from riskgauge.models.tone import TONE_PROBABILITIES
from riskgauge.plans import (
    news_sql,
    regimes_sql,
    sentiment,
    training,
    verdicts,
    verdicts_sql,
)
from tests.support import assert_same_rows, run_sql

FOLD_SIZE_COLUMNS = ["fold", "train_rows", "valid_rows"]
LABELLED_DAY_COLUMNS = [*DAY_KEY, "risk_label"]


@pytest.fixture
def run(spark, awkward_dir):
    """Return a helper that runs a query and checks the given columns against reference SQL."""

    def run_and_compare(query, sql: str, columns: list[str], **options):
        result = query(spark, awkward_dir, **options).toArrow()
        assert len(result)
        assert_same_rows(
            result.select(columns), run_sql(sql, awkward_dir).select(columns)
        )
        return result.to_pandas()

    return run_and_compare


def test_walk_forward_cv_beats_random_baseline(run):
    folds_pdf = run(
        training.walk_forward_cv, regimes_sql.WALK_FORWARD_FOLDS, FOLD_SIZE_COLUMNS
    )
    assert folds_pdf["accuracy"].mean() > 0.45 and folds_pdf[
        "logloss"
    ].mean() < math.log(3)


def test_both_ablation_models_score_entire_last_fold(run):
    last_fold_sql = f"""FROM ({regimes_sql.TRAINING_FRAME})
        WHERE trade_date >= (SELECT max(valid_start) FROM ({regimes_sql.WALK_FORWARD_FOLDS}))"""
    scored_pdf = run(training.sentiment_ablation, last_fold_sql, LABELLED_DAY_COLUMNS)
    for name in ("market", "full"):
        assert (
            scored_pdf[f"{name}_prediction"] == scored_pdf["risk_label"]
        ).mean() > 0.42
        assert scored_pdf[f"{name}_p_high"].between(0, 1).all()


def test_base_value_plus_attributions_equals_margin(run):
    explained_pdf = run(
        training.trained_model_attributions,
        regimes_sql.TRAINING_FRAME,
        LABELLED_DAY_COLUMNS,
    )
    attribution_sum = explained_pdf[
        [f"shapley_{name}" for name in MARKET_FEATURES]
    ].sum(axis=1)
    np.testing.assert_allclose(
        explained_pdf["base_value"] + attribution_sum,
        explained_pdf["margin"],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        explained_pdf["base_value"], explained_pdf["margin"].mean(), atol=1e-12
    )


def test_holdout_backtest_matches_in_sample_days_and_regimes(run):
    columns = ["symbol", "scored_days", "actual_start"]
    lead_times_pdf = run(
        training.holdout_crisis_backtest, verdicts_sql.CRISIS_BACKTEST_JOB, columns
    )
    assert (lead_times_pdf["outcome"] == "no_data").equals(
        lead_times_pdf["scored_days"] == 0
    )


def test_approx_importance_is_exact_when_input_is_below_sample_size(run):
    columns = ["feature", "row_count", "mean_abs_shapley", "importance_rank"]
    run(verdicts.approx_shapley_importance, verdicts_sql.SHAPLEY_IMPORTANCE, columns)


def test_headlines_after_cutoff_get_most_probable_tone(run):
    holdout_sql = f"FROM ({news_sql.DEDUP_HEADLINES}) WHERE year(news_date) >= 2020"
    headlines_pdf = run(
        sentiment.headline_tone_classifier,
        holdout_sql,
        ["headline_id"],
        cutoff=date(2020, 1, 1),
    )
    probabilities = headlines_pdf[list(TONE_PROBABILITIES)]
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    predicted_probability = headlines_pdf.apply(
        lambda row: row[f"p_{row['predicted_tone']}"], axis=1
    )
    assert predicted_probability.equals(probabilities.max(axis=1))
