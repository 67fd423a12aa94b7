"""Compare multi-model and resumed training against uninterrupted single-model fits."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskgauge.columns import MARKET_FEATURES
from riskgauge.functions.scalars import log_loss
from riskgauge.jobs.fitting import fit_scaled_model
from riskgauge.models import distributed, stages, store, training
from riskgauge.models.trees import BoostingSettings
from riskgauge.plans.training import resumed_training_job
from riskgauge.plans.verdicts import predict_risk
from riskgauge.runtime import materialize
from tests.support import assert_same_rows
from tests.test_boosting import assert_same_trees, planted

BOOSTING_SETTINGS = BoostingSettings(rounds=5, max_depth=2)


@pytest.fixture(scope="module")
def frame(spark):
    return materialize(spark.createDataFrame(planted(3000, seed=1)), "planted")


@pytest.fixture(scope="module")
def unbroken(frame):
    return training.fit_model(frame, settings=BOOSTING_SETTINGS)


@pytest.fixture
def passes(monkeypatch):
    """Count histogram passes and raise ``InterruptedError`` on pass number ``stop_at``."""
    original_histograms = distributed.DistributedRows.histograms
    state = {"count": 0, "stop_at": None}

    def histograms_spy(rows, levels):
        state["count"] += 1
        if state["count"] == state["stop_at"]:
            raise InterruptedError
        return original_histograms(rows, levels)

    monkeypatch.setattr(distributed.DistributedRows, "histograms", histograms_spy)
    return state


def test_folds_share_one_pass_per_level_without_lookahead_leakage(
    frame, passes, monkeypatch
):
    monkeypatch.setattr(distributed, "ROUNDS_PER_CHECKPOINT", 1)
    drifted_df = frame.withColumn("atr_norm", frame.atr_norm * F.exp(frame.n / 500))
    conditions = [frame.n < end for end in (30, 900, 3000)]
    settings = replace(BOOSTING_SETTINGS, rounds=2)
    fold_models = training.fit_models(drifted_df, conditions, settings=settings)
    assert passes["count"] == settings.rounds * settings.max_depth
    for model, condition in zip(fold_models, conditions):
        assert_same_trees(
            model, training.fit_model(drifted_df.filter(condition), settings=settings)
        )


def test_interrupted_fit_resumes_only_with_same_training_data(
    frame, unbroken, passes, tmp_path
):
    def fit(df):
        conditions = [df.n < 1000, F.lit(True)]
        return store.fit_resumably(
            df, conditions, MARKET_FEATURES, str(tmp_path), BOOSTING_SETTINGS, 2
        )

    passes["stop_at"] = 9
    with pytest.raises(InterruptedError):
        fit(frame)
    with pytest.raises(FileNotFoundError):
        store.load_model(frame.sparkSession, str(tmp_path))
    assert_same_trees(fit(frame.repartition(3))[1], unbroken)
    assert passes["count"] == 9 + 2
    fit(frame.filter("n > 0"))
    assert passes["count"] == 9 + 2 + 10


def test_interrupted_scaled_fit_resumes_with_saved_scaler(
    spark, frame, passes, tmp_path
):
    train_df = frame.selectExpr(
        "*", "string(n % 4) AS symbol", "DATE '2020-01-01' AS trade_date"
    )
    model_dir = str(tmp_path)
    settings = replace(BOOSTING_SETTINGS, rounds=3)

    def fit(df):
        return fit_scaled_model(
            df, date(2021, 1, 1), model_dir, MARKET_FEATURES, settings, 2
        )

    passes["stop_at"] = 5
    with pytest.raises(InterruptedError):
        fit(train_df)
    with pytest.raises(FileNotFoundError):
        stages.load_pipeline(spark, model_dir)
    fit(train_df.repartition(3, "n"))
    assert passes["count"] == 5 + 2
    scaler, classifier = stages.load_pipeline(spark, model_dir).stages
    expected_model = training.fit_model(
        scaler.transform(train_df), scaler.getOutputCols(), settings
    )
    assert_same_trees(classifier.trees, expected_model)
    stages.fit_or_load_scaler(
        stages.SymbolScaler(MARKET_FEATURES), train_df.filter("n > 0"), model_dir
    )
    assert len(list(tmp_path.glob("*-scaler-*"))) == 2


def test_partially_written_checkpoint_is_ignored(
    spark, frame, unbroken, passes, tmp_path
):
    def carry_on(**kwargs):
        return store.resume_training(
            frame, MARKET_FEATURES, str(tmp_path), BOOSTING_SETTINGS, 1, **kwargs
        )

    store.save_model(spark, unbroken.first_rounds(2), str(tmp_path))
    assert carry_on(stop_at=4).rounds == 4
    assert store.load_model(spark, str(tmp_path)).rounds == 2
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    carry_on()
    assert passes["count"] == (2 + 2) * BOOSTING_SETTINGS.max_depth
    assert_same_trees(store.load_model(spark, str(tmp_path)), unbroken)


def test_resume_rejects_missing_or_incompatible_model(spark, frame, unbroken, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.resume_training(frame, MARKET_FEATURES, str(tmp_path))
    store.save_model(spark, unbroken, str(tmp_path))
    with pytest.raises(ValueError, match="frame's are ema_signal, volume_z$"):
        store.resume_training(frame, MARKET_FEATURES[:2], str(tmp_path))
    with pytest.raises(ValueError, match="already has 5 rounds"):
        store.resume_training(
            frame, MARKET_FEATURES, str(tmp_path), BoostingSettings(rounds=4)
        )


def test_resumed_training_job_preserves_saved_trees_and_reduces_loss(spark, sample_dir):
    def compute_balanced_loss(df):
        class_loss_df = df.groupBy("risk_label").agg(F.avg(log_loss()).alias("loss"))
        return class_loss_df.agg(F.avg("loss")).first()[0]

    baseline_df = predict_risk(spark, sample_dir)
    resumed_df = resumed_training_job(spark, sample_dir)
    initial_df = resumed_df.select(
        "symbol", "trade_date", resumed_df.start_p_high.alias("p_high")
    )
    assert_same_rows(initial_df, baseline_df.select(*initial_df.columns))
    assert resumed_df.first().rounds == 25 and compute_balanced_loss(
        resumed_df
    ) < compute_balanced_loss(baseline_df)
