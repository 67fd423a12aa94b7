"""Tests for the persisted scaler and classifier pipeline and for arbitrary feature names."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest

from riskgauge.cli import main
from riskgauge.columns import MARKET_FEATURES
from riskgauge.jobs import fitting, studies
from riskgauge.models.scoring import predict
from riskgauge.models.stages import SymbolScaler, load_pipeline, save_pipeline
from riskgauge.models.store import fit_resumably, load_model, save_model
from riskgauge.models.training import fit_model
from riskgauge.models.trees import BoostingSettings
from riskgauge.operators.evaluation import summarize_validation
from riskgauge.operators.frames import training_frame
from riskgauge.plans.regimes_sql import TRAINING_FRAME
from riskgauge.plans.training import saved_scaler_risk_job, scaled_model_importance
from riskgauge.runtime import temporary_table
from riskgauge.sources.saved import overwrite_table, read_saved_table
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples
from tests.test_boosting import planted

FAST_BOOSTING_SETTINGS = BoostingSettings(rounds=1, max_depth=2)
FEATURES = list(MARKET_FEATURES)
CUTOFF_DATE = date(2021, 1, 1)


@pytest.fixture(scope="module")
def days():
    """Daily rows with two price levels, a constant feature, and a symbol unseen before the cutoff."""
    pdf = planted(1500, seed=5)
    pdf["trade_date"] = [date(2020, 1, 1) + timedelta(n // 3) for n in pdf["n"]]
    pdf["symbol"] = [("cheap", "dear", "new")[n % 3] for n in pdf["n"]]
    pdf.loc[pdf["symbol"] == "dear", "atr_norm"] *= 1000
    pdf.loc[pdf["symbol"] == "cheap", "ema_signal"] = 4.0 + (
        pdf["trade_date"] >= CUTOFF_DATE
    )
    return pdf[(pdf["symbol"] != "new") | (pdf["trade_date"] >= CUTOFF_DATE)]


def test_scaling_matches_pandas(spark, days):
    train_pdf = days[days["trade_date"] < CUTOFF_DATE]
    scaler = SymbolScaler(FEATURES).fit(spark.createDataFrame(train_pdf))
    scaled_pdf = scaler.transform(spark.createDataFrame(days)).toPandas()
    for symbol, group in scaled_pdf.groupby("symbol"):
        reference = (
            train_pdf[FEATURES]
            if symbol == "new"
            else train_pdf[train_pdf["symbol"] == symbol][FEATURES]
        )
        expected = (group[FEATURES] - reference.mean()) / reference.std(ddof=0).replace(
            0, 1
        )
        np.testing.assert_allclose(group[scaler.getOutputCols()], expected, atol=1e-10)
    assert len(scaled_pdf) == len(days)
    with pytest.raises(ValueError, match="no training rows"):
        SymbolScaler(FEATURES).fit(spark.createDataFrame(days).where("n < 0"))


def test_loaded_pipeline_matches_fitted_pipeline_without_training_data(
    spark, days, tmp_path
):
    model_dir = str(tmp_path)
    df = spark.createDataFrame(days)
    with pytest.raises(FileNotFoundError):
        load_pipeline(spark, model_dir)
    with temporary_table(df, "frame") as stored_df:
        pipeline = fitting.fit_scaled_model(
            stored_df, CUTOFF_DATE, model_dir, FEATURES[::-1], FAST_BOOSTING_SETTINGS
        )
    expected = pipeline.transform(df).toArrow()
    pipeline.stages.pop()
    save_pipeline(spark, pipeline, model_dir)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert load_pipeline(spark, model_dir).stages[0].getInputCols() == FEATURES[::-1]
    assert_same_rows(fitting.score_with_scaled_model(df, model_dir), expected)


def test_saved_scaler_job_predicts_holdout_days(spark, sample_dir):
    scored_pdf = saved_scaler_risk_job(spark, sample_dir).toPandas()
    assert scored_pdf.notna().all(axis=None) and scored_pdf["trade_date"].min() >= date(
        2024, 1, 1
    )
    assert (scored_pdf["prediction"] == scored_pdf["risk_label"]).mean() >= 0.55


def test_training_supports_arbitrary_feature_names(spark, days, tmp_path):
    special_names = ["Adj Close", "sent.score", "fold", "Prediction"]
    plain_names = list("abcd")
    source_df = spark.createDataFrame(days).selectExpr(
        "symbol", "trade_date", "abs(volume_z) + n / 300", "n * 1d", *FEATURES, "n"
    )

    def train_and_score(feature_names):
        dirs = [
            str(tmp_path / f"{kind}-{feature_names[2]}")
            for kind in ("table", "model", "results")
        ]
        renamed_df = source_df.toDF(
            "symbol", "trade_date", "rv_21", *feature_names, "un`used.too"
        )
        saved_df = overwrite_table(renamed_df, dirs[0], "csv")
        scored_df = studies.train_and_evaluate(
            spark, *dirs, FAST_BOOSTING_SETTINGS, feature_names
        )
        rescored_df = predict(
            training_frame(saved_df, feature_names), load_model(spark, dirs[1])
        )
        assert_same_rows(
            *(
                df.select("symbol", "trade_date", "p_high")
                for df in (scored_df, rescored_df)
            )
        )
        return scored_df

    actual_df = train_and_score(special_names)
    expected_df = train_and_score(plain_names)
    assert actual_df.columns[2:6] == [
        *special_names[:2],
        "feature_fold",
        "feature_Prediction",
    ]
    assert_same_rows(actual_df.toDF(*expected_df.columns), expected_df)


def test_interrupted_training_resumes_with_original_feature_names(
    spark, days, tmp_path
):
    def interrupt(*args):
        raise InterruptedError

    dirs = [str(tmp_path / name) for name in ("features", "model", "results")]
    features_df = overwrite_table(spark.createDataFrame(days), dirs[0])
    settings = BoostingSettings(rounds=2, max_depth=1)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(
            studies, "fit_resumably", partial(fit_resumably, rounds_per_save=1)
        )
        monkeypatch.setattr(studies, "save_model", interrupt)
        studies.train_and_evaluate(spark, *dirs, settings)
    resumed_df = fitting.resume_fit_and_score(
        training_frame(features_df), dirs[1], settings=settings
    )
    schema = "symbol string, trade_date date, p_high double"
    expected_df = read_saved_table(spark, f"{dirs[2]}/predictions", schema)
    assert_same_rows(resumed_df.select(*expected_df.columns), expected_df)


def test_cli_runs_scaled_and_resumed_training(spark, days, tmp_path):
    def run_job(job, *options):
        dir_options = [f"--{name}={tmp_path / name}" for name in ("features", "model")]
        main([job, *dir_options, f"--output={tmp_path / job}", *options])

    def read_scores(job):
        schema = "symbol string, trade_date date, p_high double"
        return read_saved_table(spark, str(tmp_path / job), schema)

    features_df = spark.createDataFrame(days.assign(own=days["atr_norm"]))
    overwrite_table(features_df, str(tmp_path / "features"))
    run_job(
        "train-scaled",
        f"--end={CUTOFF_DATE}",
        "--rounds=1",
        "--columns",
        "own",
        "volume_z",
    )
    run_job("score-scaled")
    holdout_df = read_scores("score-scaled").where(f"trade_date >= '{CUTOFF_DATE}'")
    assert_same_rows(holdout_df, read_scores("train-scaled"))
    run_job("train", "--rounds=1")
    run_job("resume", "--rounds=2")
    assert load_model(spark, str(tmp_path / "model")).rounds == 2
    assert read_scores("resume").dropna().count() == len(days) - 3


@pytest.mark.parametrize("scaled", [False, True])
def test_explain_supports_arbitrary_feature_names(spark, days, tmp_path, scaled):
    feature_names = ["sent.score", "margin", "feature_0"]
    pdf = days[["symbol", "trade_date", "risk_label", *FEATURES]]
    pdf = pdf.rename(columns=dict(zip(FEATURES, feature_names)))
    features_dir, model_dir, results_dir = (
        str(tmp_path / name) for name in ("table", "model", "results")
    )
    stored_df = overwrite_table(spark.createDataFrame(pdf).coalesce(1), features_dir)
    if scaled:
        model = (
            fitting.fit_scaled_model(
                stored_df, CUTOFF_DATE, model_dir, feature_names, FAST_BOOSTING_SETTINGS
            )
            .stages[-1]
            .trees
        )
    else:
        save_model(
            spark,
            model := fit_model(stored_df, feature_names, FAST_BOOSTING_SETTINGS),
            model_dir,
        )
    main(
        [
            "explain",
            f"--features={features_dir}",
            f"--model={model_dir}",
            f"--output={results_dir}",
        ]
    )

    attributions = spark.read.parquet(f"{results_dir}/attributions/*").toPandas()
    pivoted = attributions.pivot(index=["symbol", "trade_date"], columns="feature")
    assert len(pivoted) == len(pdf) - 3
    inputs = {
        model_feature: pivoted["feature_value", name].to_numpy()
        for model_feature, name in zip(model.features, feature_names)
    }
    reconstructed_margins = (
        pivoted["shapley_value"].sum(axis=1) + attributions["base_value"][0]
    )
    np.testing.assert_allclose(
        reconstructed_margins, model.margins(inputs, len(pivoted))[2], atol=1e-12
    )
    for name in feature_names:
        lagged = pdf.loc[pdf["symbol"] == "dear", name][:-1]
        assert np.corrcoef(pivoted["feature_value", name]["dear"], lagged)[
            0, 1
        ] == pytest.approx(1)
    importance_df = spark.read.parquet(f"{results_dir}/feature_importance/*")
    importance = dict(importance_df.select("feature", "mean_abs_shapley").collect())
    assert importance == pytest.approx(pivoted["shapley_value"].abs().mean().to_dict())


def test_validation_curve_matches_validation_stopped_at_same_round(spark, days):
    df = spark.createDataFrame(days).coalesce(1)
    curves = studies.compute_validation_curves(
        df, FEATURES, replace(FAST_BOOSTING_SETTINGS, rounds=2)
    ).toPandas()
    one_round_summary = summarize_validation(
        *studies.predict_out_of_fold(df, FEATURES, FAST_BOOSTING_SETTINGS)
    ).toPandas()
    first_round = curves[curves["boost_round"] == 1]
    columns = ["fold", "logloss", "accuracy"]
    expected = one_round_summary[
        one_round_summary["fold"].isin(range(1, 6))
    ].sort_values("fold")
    np.testing.assert_allclose(
        first_round.sort_values("fold")[columns], expected[columns]
    )
    mean_logloss = curves.groupby("boost_round")["logloss"].mean()
    np.testing.assert_allclose(
        curves["mean_logloss"], mean_logloss[curves["boost_round"]]
    )
    assert list(curves["is_best"]) == list(
        curves["boost_round"] == mean_logloss.idxmin()
    )


def test_scaled_model_importance_covers_all_rows(spark, sample_dir):
    importance_df = scaled_model_importance(
        spark, sample_dir, settings=FAST_BOOSTING_SETTINGS
    )
    _, feature_names, row_counts = zip(
        *collect_sorted_tuples(importance_df, "importance_rank", "feature", "row_count")
    )
    assert feature_names[0] == "atr_norm" and sorted(feature_names) == sorted(FEATURES)
    assert set(row_counts) == {len(run_sql(TRAINING_FRAME, sample_dir))}
