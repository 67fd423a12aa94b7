"""Queries that train the risk classifier.

They default to trial runs with few boosting rounds; pass ``BoostingSettings()`` for the full 500.
"""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import (
    ALL_FEATURES,
    DAY_KEY,
    MARKET_FEATURES,
    PROBABILITY_COLUMNS,
)
from riskgauge.jobs import fitting, studies
from riskgauge.jobs.daily import run_from_saved_tables
from riskgauge.models import store
from riskgauge.models.scoring import compute_loss_curve, predict
from riskgauge.models.training import fit_model
from riskgauge.models.trees import BoostingSettings
from riskgauge.operators.backtest import window_lead_times
from riskgauge.operators.evaluation import accuracy, summarize_validation
from riskgauge.operators.folds import collect_folds
from riskgauge.operators.frames import with_news_signals
from riskgauge.plans.features import market_features, save_market_features
from riskgauge.plans.regimes import sentiment_training_frame, training_frame
from riskgauge.plans.sentiment import save_sentiment_signals, sentiment_signals
from riskgauge.plans.verdicts import import_risk_log, load_risk_model
from riskgauge.runtime import materialize, create_scratch_dir, run_concurrently
from riskgauge.sources.saved import overwrite_table
from riskgauge.sources.tables import read_table

TRIAL_SETTINGS = BoostingSettings(rounds=5)
# A fair comparison needs near-convergence; a higher learning rate gets there in far fewer rounds.
CONVERGED_SETTINGS = BoostingSettings(rounds=30, learning_rate=0.3)

_PREDICTION_COLUMNS = (*DAY_KEY, "risk_label", "prediction", *PROBABILITY_COLUMNS)


def train_risk_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Fit one model on all symbols, save and reload it, then score every day."""
    training_df = materialize(training_frame(spark, data_dir), "frame")
    model_dir = create_scratch_dir(spark, "model")
    store.save_model(
        spark, fit_model(training_df, MARKET_FEATURES, settings), model_dir
    )
    model = store.load_model(spark, model_dir)
    return predict(training_df, model).select(
        *_PREDICTION_COLUMNS, F.lit(model.settings.rounds).alias("rounds")
    )


def walk_forward_cv(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Compute out-of-fold accuracy and log loss, refitting for each of five walk-forward folds."""
    training_df = materialize(training_frame(spark, data_dir), "frame")
    return summarize_validation(
        *studies.predict_out_of_fold(training_df, MARKET_FEATURES, settings)
    )


def walk_forward_lead_time(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Compute lead times for each crisis window from out-of-fold predictions."""
    training_df = materialize(training_frame(spark, data_dir), "frame")
    out_of_fold_df, _ = studies.predict_out_of_fold(
        training_df, MARKET_FEATURES, settings
    )
    return window_lead_times(
        out_of_fold_df,
        read_table(spark, data_dir, "crisis_windows"),
        symbols=training_df,
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Compute the last fold's training and validation loss after each boosting round."""
    training_df = materialize(training_frame(spark, data_dir), "frame")
    is_training = collect_folds(training_df)[-1].training
    return compute_loss_curve(
        training_df,
        fit_model(training_df.filter(is_training), MARKET_FEATURES, settings),
        is_training,
    )


def walk_forward_loss_curves(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Compute each fold's validation loss per boosting round, for tuning the number of rounds."""
    training_df = materialize(training_frame(spark, data_dir), "frame")
    return studies.compute_validation_curves(training_df, MARKET_FEATURES, settings)


def scaled_model_importance(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 1, 1),
    settings: BoostingSettings = TRIAL_SETTINGS,
) -> DataFrame:
    """Fit and save a model on scaled features, then rank them by High-risk score importance."""
    features_path, training_df = run_concurrently(
        spark,
        lambda: save_market_features(spark, data_dir),
        lambda: materialize(training_frame(spark, data_dir), "frame"),
    )
    model_dir = create_scratch_dir(spark, "model")
    results_dir = create_scratch_dir(spark, "explained")
    fitting.fit_scaled_model(training_df, cutoff, model_dir, MARKET_FEATURES, settings)
    return fitting.explain_saved_model(spark, features_path, model_dir, results_dir)


def fit_or_load(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Report model reuse over four runs: initial, repeat, added news features, forced retrain."""
    training_df = materialize(sentiment_training_frame(spark, data_dir), "frame")
    model_dir = create_scratch_dir(spark, "model")
    run_configs = [
        (MARKET_FEATURES, False),
        (MARKET_FEATURES, False),
        (ALL_FEATURES, False),
        (ALL_FEATURES, True),
    ]
    report_dfs = []
    for run_no, (features, force_retrain) in enumerate(run_configs, 1):
        fit_result = store.fit_or_load(
            training_df, features, model_dir, settings, force_retrain
        )
        report_df = predict(training_df, fit_result.model).agg(
            F.lit(run_no).alias("run_no"),
            F.lit(len(features)).alias("feature_count"),
            F.lit(fit_result.reason).alias("reason"),
            F.lit(fit_result.trained).alias("trained"),
            F.count("*").alias("scored_rows"),
            accuracy(),
            F.avg("p_high").alias("mean_p_high"),
        )
        report_dfs.append(report_df)
    return reduce(DataFrame.union, report_dfs)


def sentiment_ablation(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Predict the same held-out days with and without news features to measure their benefit."""
    training_df = sentiment_training_frame(spark, data_dir)
    scored_df = studies.run_news_ablation(
        training_df, create_scratch_dir(spark, "study"), settings
    )
    output_columns = (
        "market_prediction",
        "full_prediction",
        "market_p_high",
        "full_p_high",
    )
    return scored_df.select(*DAY_KEY, "risk_label", *output_columns)


def baseline_comparison(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = CONVERGED_SETTINGS
) -> DataFrame:
    """Compare the boosted model with linear and random forest baselines on held-out dates."""
    return studies.compare_with_baselines(
        training_frame(spark, data_dir), settings=settings
    )


def per_symbol_models(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Fit one model per symbol and score every day with its symbol's model."""
    training_df = training_frame(spark, data_dir)
    model_dir = create_scratch_dir(spark, "models")
    return studies.fit_per_symbol(training_df, model_dir, settings).select(
        *_PREDICTION_COLUMNS
    )


def trained_model_attributions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Fit a model and return each feature's Shapley value for every day's High-risk score."""
    output_dirs = create_scratch_dir(spark, "model"), create_scratch_dir(
        spark, "results"
    )
    training_df = training_frame(spark, data_dir)
    attributions_df = studies.fit_and_explain(
        training_df, *output_dirs, settings=settings
    )
    shapley_columns = (f"shapley_{name}" for name in MARKET_FEATURES)
    return attributions_df.select(
        *DAY_KEY, "risk_label", "margin", "base_value", *shapley_columns
    )


def holdout_crisis_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Compute out-of-sample lead times for the 2020 crash."""
    training_df = training_frame(spark, data_dir)
    results_dir = create_scratch_dir(spark, "backtest")
    return studies.backtest_crisis_out_of_sample(
        training_df, results_dir, settings=settings
    )


def train_evaluate_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Run the training job and return each day's out-of-fold and in-sample predictions."""
    output_dirs = create_scratch_dir(spark, "model"), create_scratch_dir(
        spark, "results"
    )
    features_path = save_market_features(spark, data_dir)
    predictions_df = studies.train_and_evaluate(
        spark, features_path, *output_dirs, settings
    )
    return predictions_df.select(
        *DAY_KEY, "risk_label", "fold", "cv_prediction", "prediction"
    )


def feature_list_training_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Run the training job on a saved table with news signals, using the daily job's features."""
    table_dir, model_dir, results_dir = (
        create_scratch_dir(spark, "training") for _ in range(3)
    )
    features_df = market_features(spark, data_dir)
    signals_df = sentiment_signals(spark, data_dir)
    overwrite_table(with_news_signals(features_df, signals_df), table_dir)
    job_dirs = table_dir, model_dir, results_dir
    predictions_df = studies.train_and_evaluate(
        spark, *job_dirs, settings, ALL_FEATURES
    )
    feature_count = F.lit(len(store.load_model(spark, model_dir).features)).alias(
        "feature_count"
    )
    output_columns = ("fold", "cv_prediction", "cv_p_high", "prediction")
    return predictions_df.select(*DAY_KEY, "risk_label", *output_columns, feature_count)


def saved_scaler_risk_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 1),
    settings: BoostingSettings = TRIAL_SETTINGS,
) -> DataFrame:
    """Score days from ``cutoff`` on with a saved scaler and classifier fitted on earlier days."""
    training_df = training_frame(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    scored_df = fitting.fit_and_score_holdout(
        training_df, cutoff, model_dir, settings=settings
    )
    scaled_columns = (f"{name}_scaled" for name in MARKET_FEATURES)
    return scored_df.select(
        *DAY_KEY, "risk_label", *scaled_columns, "prediction", *PROBABILITY_COLUMNS
    )


def resumed_training_job(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Score every day with the saved all-features model, before and after resuming training.

    Training stops halfway and resumes from the checkpoint in the model directory. ``rounds`` is the
    total number of boosting rounds, by default the saved rounds plus ``TRIAL_SETTINGS.rounds``.
    """
    training_df = materialize(sentiment_training_frame(spark, data_dir), "frame")
    initial_model = load_risk_model(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    initial_model.require_features(ALL_FEATURES)
    store.save_model(spark, replace(initial_model, features=ALL_FEATURES), model_dir)
    settings = BoostingSettings(
        rounds=rounds or initial_model.rounds + TRIAL_SETTINGS.rounds
    )
    halfway_round = (initial_model.rounds + settings.rounds) // 2
    store.resume_training(
        training_df, ALL_FEATURES, model_dir, settings, stop_at=halfway_round
    )
    scored_df = fitting.resume_fit_and_score(
        training_df, model_dir, ALL_FEATURES, settings
    )
    final_model = store.load_model(spark, model_dir)
    output_columns = (
        "start_p_high",
        "prediction",
        *PROBABILITY_COLUMNS,
        F.lit(final_model.rounds).alias("rounds"),
    )
    comparison_df = predict(
        scored_df, final_model.first_rounds(initial_model.rounds), "start_"
    )
    return comparison_df.select(*DAY_KEY, "risk_label", *output_columns)


def daily_risk_job(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = TRIAL_SETTINGS
) -> DataFrame:
    """Run the daily job, fitting its first model, and return today's logged, explained verdicts."""
    features_path, signals_path, results_dir = run_concurrently(
        spark,
        lambda: save_market_features(spark, data_dir),
        lambda: save_sentiment_signals(spark, data_dir),
        lambda: import_risk_log(spark, data_dir),
    )
    model_dir = create_scratch_dir(spark, "model")
    run_result = run_from_saved_tables(
        spark, features_path, signals_path, model_dir, results_dir, settings=settings
    )
    verdicts_df = run_result.verdicts.drop("top_shapley", "replaced")
    return verdicts_df.withColumn(
        "train_accuracy", F.lit(run_result.train_accuracy).cast("double")
    )


def crisis_study_job(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2010, 1, 1),
    end: date = date(2024, 1, 1),
    settings: BoostingSettings = TRIAL_SETTINGS,
) -> DataFrame:
    """Run a market-only historical study and return closes and in-sample High-risk probabilities."""
    raw_bars_df = read_table(spark, data_dir, "daily_bars")
    results_dir = create_scratch_dir(spark, "study")
    return studies.run_crisis_study(
        raw_bars_df, start, end, results_dir, settings=settings
    )
