"""Queries for risk labels, training frames and walk-forward cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from riskgauge.columns import ALL_FEATURES, DAY_KEY, MARKET_FEATURES
from riskgauge.functions.scalars import risk_name
from riskgauge.functions.series import PER_SYMBOL
from riskgauge.operators import drift, folds, frames, labels
from riskgauge.operators.backtest import join_crisis_windows
from riskgauge.operators.indicators import CHART_COLUMNS
from riskgauge.plans.features import market_features
from riskgauge.plans.sentiment import sentiment_signals
from riskgauge.runtime import materialize
from riskgauge.sources.tables import read_table


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market features with a ``risk_label`` column added."""
    return labels.with_risk_label(market_features(spark, data_dir))


def risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol volatility thresholds between Low, Medium and High risk."""
    return labels.compute_risk_thresholds(market_features(spark, data_dir))


def approx_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate thresholds pooled across all symbols, overall and per year."""
    return labels.compute_pooled_thresholds(market_features(spark, data_dir))


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day with a risk class based on its symbol's volatility history."""
    risk_name_col = risk_name("risk_label").alias("risk_name")
    return labelled_features(spark, data_dir).select(
        *DAY_KEY, "rv_21", "risk_label", risk_name_col
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day count, share of days and mean volatility per symbol and regime."""
    return labels.label_distribution(labelled_features(spark, data_dir))


def regime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's runs of consecutive days in one regime, along with the next regime."""
    return labels.find_regime_episodes(labelled_features(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day regime transition frequencies per symbol, including self-transitions."""
    return labels.compute_regime_transitions(labelled_features(spark, data_dir))


def regime_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols in each regime per day, and those that entered High risk that day."""
    return labels.compute_regime_breadth(labelled_features(spark, data_dir))


def crisis_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled features in each crisis window, computed over the full history."""
    labelled_df = labelled_features(spark, data_dir).select(
        *DAY_KEY, *CHART_COLUMNS, "risk_label"
    )
    return join_crisis_windows(
        labelled_df, read_table(spark, data_dir, "crisis_windows")
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's label with the three market features lagged by one trading day."""
    return frames.training_frame(
        frames.select_model_inputs(market_features(spark, data_dir))
    )


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join same-day market features and news signals, the inputs for the next day's prediction."""
    features_df = market_features(spark, data_dir)
    signals_df = sentiment_signals(spark, data_dir)
    return frames.with_news_signals(features_df, signals_df).select(
        *DAY_KEY, *ALL_FEATURES
    )


def sentiment_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's label with market features and news signals lagged by one trading day."""
    features_df = market_features(spark, data_dir)
    signals_df = sentiment_signals(spark, data_dir)
    return frames.build_sentiment_training_frame(
        frames.select_model_inputs(features_df), signals_df
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date boundaries and row counts of the five expanding-window folds."""
    return folds.walk_forward_folds(_load_training_labels(spark, data_dir))


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the five cross-validation fits and the final fit."""
    counts_df = (
        _load_training_labels(spark, data_dir)
        .groupBy("trade_date", "risk_label")
        .count()
    )
    materialized_df = materialize(counts_df, "label-counts")
    return folds.class_weights(
        materialized_df,
        folds.collect_folds(materialized_df, weight="count"),
        weight="count",
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise features per symbol for pooling, using the last fold's training statistics."""
    training_df = materialize(training_frame(spark, data_dir), "frame")
    flagged_df = training_df.withColumn(
        "is_training", folds.collect_folds(training_df)[-1].training
    )
    scaled_df = frames.standardize(
        flagged_df, MARKET_FEATURES, flagged_df.is_training, suffix="_scaled"
    )
    return scaled_df.drop(*MARKET_FEATURES, "risk_label")


def past_only_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel each validation day without lookahead, keeping its full-history label alongside."""
    labels_df = risk_labels(spark, data_dir).drop("risk_name")
    flagged_df = materialize(
        labels_df.withColumn("in_frame", PER_SYMBOL.position() > 1), "labels"
    )
    return folds.relabel_without_lookahead(
        flagged_df, folds.collect_folds(flagged_df.filter("in_frame"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train-to-validation drift per fold and feature, as an indicator for retraining."""
    training_df = materialize(sentiment_training_frame(spark, data_dir), "frame")
    return drift.compute_feature_drift(
        training_df, folds.collect_folds(training_df), ALL_FEATURES
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training frame's keys and labels without the cost of computing its features."""
    inputs_df = frames.select_model_inputs(
        market_features(spark, data_dir), ["close_price"]
    )
    return frames.training_frame(inputs_df, ["close_price"])
