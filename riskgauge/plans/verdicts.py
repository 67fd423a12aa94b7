"""Scoring and explainability queries for the saved models in ``risk_trees`` (no training)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import ALL_FEATURES, DAY_KEY, NEWS_SIGNALS, PROBABILITY_COLUMNS
from riskgauge.jobs.daily import backtest_model, run_daily_risk, score_saved_files
from riskgauge.jobs.history import RiskHistory
from riskgauge.jobs.replay import replay_runs
from riskgauge.models import shapley
from riskgauge.models.scoring import predict, compute_staged_metrics
from riskgauge.models.store import model_from_trees, models_from_trees
from riskgauge.models.trees import RiskModel
from riskgauge.operators.backtest import CRASH_2020, Period
from riskgauge.operators.frames import get_latest_rows, select_model_inputs
from riskgauge.operators.history import with_verdict
from riskgauge.plans.features import market_features, market_features_job
from riskgauge.plans.regimes import merge_features, sentiment_training_frame
from riskgauge.plans.sentiment import (
    daily_sentiment_job,
    sentiment_signals,
    supplied_tone_model,
)
from riskgauge.runtime import materialize, create_scratch_dir, run_concurrently
from riskgauge.sources.exports import export_csv
from riskgauge.sources.feature_files import write_feature_files
from riskgauge.sources.tables import read_table
from riskgauge.streaming.bars import VerdictStream

MARKET_MODEL, FULL_MODEL = "market", "full"


def load_risk_model(
    spark: SparkSession, data_dir: str, model_name: str = FULL_MODEL
) -> RiskModel:
    """Load a model by name from the ``risk_trees`` table."""
    return model_from_trees(read_table(spark, data_dir, "risk_trees"), model_name)


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk class and class probabilities for every instrument and day."""
    scored_df = predict(
        sentiment_training_frame(spark, data_dir), load_risk_model(spark, data_dir)
    )
    return scored_df.select(*DAY_KEY, "risk_label", "prediction", *PROBABILITY_COLUMNS)


def next_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each instrument's risk for the trading day after its latest ``trade_date``.

    The model uses features lagged by one day, so the latest unlagged features predict the next day.
    """
    latest_df = get_latest_rows(merge_features(spark, data_dir))
    return with_verdict(predict(latest_df, load_risk_model(spark, data_dir)))


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact Shapley value for every day's High-risk score."""
    return shapley.unpivot_attributions(
        _explain_training_frame(spark, data_dir), ALL_FEATURES
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean absolute Shapley value for the High-risk score."""
    return shapley.feature_importance(
        _explain_training_frame(spark, data_dir), ALL_FEATURES
    )


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each feature's attributions, with the mean feature value per bin."""
    return shapley.summarize_attributions(
        _explain_training_frame(spark, data_dir), ALL_FEATURES
    )


def approx_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance from a deterministic sample of days."""
    bars_df = read_table(spark, data_dir, "daily_bars")
    approx_rows = bars_df.agg(F.approx_count_distinct(F.xxhash64(*DAY_KEY))).first()[0]
    training_df = sentiment_training_frame(spark, data_dir)
    model = load_risk_model(spark, data_dir)
    return shapley.estimate_importance(
        training_df, model, ALL_FEATURES, expected_rows=approx_rows
    )


def staged_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss and accuracy of every saved model after each boosting round."""
    models = models_from_trees(read_table(spark, data_dir, "risk_trees"))
    return compute_staged_metrics(sentiment_training_frame(spark, data_dir), models)


def crisis_backtest_job(
    spark: SparkSession, data_dir: str, period: Period = CRASH_2020
) -> DataFrame:
    """Backtest a crisis period and return the saved warning lead time for each instrument."""
    training_df = sentiment_training_frame(spark, data_dir)
    model = load_risk_model(spark, data_dir)
    return backtest_model(
        training_df, model, create_scratch_dir(spark, "backtest"), period
    )


def import_risk_log(spark: SparkSession, data_dir: str) -> str:
    """Load the ``risk_log`` table into a new results directory's history and return its path."""
    results_dir = create_scratch_dir(spark, "results")
    RiskHistory(spark, results_dir).apply_log(read_table(spark, data_dir, "risk_log"))
    return results_dir


def cached_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, explain and record today's verdict for every instrument with the saved full model."""
    features_df, signals_df, model, results_dir = run_concurrently(
        spark,
        lambda: select_model_inputs(market_features(spark, data_dir)),
        lambda: materialize(sentiment_signals(spark, data_dir), "signals"),
        lambda: load_risk_model(spark, data_dir),
        lambda: import_risk_log(spark, data_dir),
    )
    return run_daily_risk(features_df, signals_df, model, results_dir).verdicts.drop(
        "risk_label"
    )


def market_only_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's market-only verdicts into the risk history and return the full history."""
    features_df, model, results_dir = run_concurrently(
        spark,
        lambda: select_model_inputs(market_features(spark, data_dir)),
        lambda: load_risk_model(spark, data_dir, MARKET_MODEL),
        lambda: import_risk_log(spark, data_dir),
    )
    run_daily_risk(features_df, None, model, results_dir, no_sentiment=True)
    is_new = F.isnull("entry_id").alias("is_new")
    history_df = RiskHistory(spark, results_dir).records.read()
    return history_df.select(*DAY_KEY, "prediction", *PROBABILITY_COLUMNS, is_new)


def saved_files_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every day using only per-instrument feature files and a daily sentiment export."""
    feature_dir = create_scratch_dir(spark, "features")
    sentiment_path = create_scratch_dir(spark, "news")

    def save_features() -> None:
        features_df = market_features_job(spark, data_dir, file_format="parquet")
        write_feature_files(features_df, feature_dir)

    def save_sentiment() -> None:
        sentiment_df = daily_sentiment_job(spark, data_dir)
        export_csv(sentiment_df.withColumnRenamed("news_date", "date"), sentiment_path)

    model, _, _ = run_concurrently(
        spark,
        lambda: load_risk_model(spark, data_dir),
        save_features,
        save_sentiment,
    )
    return score_saved_files(spark, feature_dir, sentiment_path, model).select(
        *DAY_KEY,
        "close_price",
        "risk_label",
        *NEWS_SIGNALS,
        "prediction",
        *PROBABILITY_COLUMNS
    )


def point_in_time_replay_job(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 12, 25),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Backfill missed runs from the data available on each run date and return their verdicts."""
    tables = (
        read_table(spark, data_dir, n)
        for n in ("daily_bars", "headlines", "news_queries")
    )
    models = supplied_tone_model(spark, data_dir), load_risk_model(spark, data_dir)
    return replay_runs(
        *tables, *models, create_scratch_dir(spark, "results"), start_date, end_date
    )


def stream_risk_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars as a stream and return each instrument's latest verdict."""
    model = load_risk_model(spark, data_dir, MARKET_MODEL)
    stream = VerdictStream(spark, create_scratch_dir(spark, "verdict-stream"), model)
    return stream.replay(read_table(spark, data_dir, "daily_bars"), "fetched_at")


def _explain_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = sentiment_training_frame(spark, data_dir)
    model = load_risk_model(spark, data_dir)
    return shapley.explain(training_df, model, ALL_FEATURES)
