"""Daily job that computes, explains and saves a risk verdict for each instrument."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import (
    ALL_FEATURES,
    DAY_KEY,
    MARKET_FEATURES,
    PROBABILITY_COLUMNS,
)
from riskgauge.functions.scalars import risk_name
from riskgauge.jobs.history import RiskHistory
from riskgauge.jobs.market import read_features
from riskgauge.jobs.news import read_signals
from riskgauge.models import shapley
from riskgauge.models.scoring import predict
from riskgauge.models.store import fit_or_load
from riskgauge.models.trees import BoostingSettings, RiskModel
from riskgauge.operators import evaluation, frames, reports
from riskgauge.operators.backtest import CRASH_2020, Period, period_lead_times
from riskgauge.operators.history import latest_verdicts
from riskgauge.runtime import materialize, run_concurrently, temporary_table
from riskgauge.sources import files
from riskgauge.sources.feature_files import read_feature_files
from riskgauge.sources.saved import has_saved_table, overwrite_table, overwrite_tables

log = logging.getLogger(__name__)


class DailyRunResult(NamedTuple):
    """A run's saved verdicts, plus in-sample accuracy if the run fitted or loaded the model."""

    verdicts: DataFrame
    train_accuracy: float | None


def run_from_saved_tables(
    spark: SparkSession,
    features_path: str,
    signals_path: str | None,
    model: RiskModel | str,
    results_dir: str,
    **options,
) -> DailyRunResult:
    """Call :func:`run_daily_risk` on saved tables, without news features if no signals exist."""
    features = read_features(spark, features_path, needed=("rv_21", *MARKET_FEATURES))
    has_signals = signals_path is not None and has_saved_table(spark, signals_path)
    signals = read_signals(spark, signals_path) if has_signals else None
    return run_daily_risk(features, signals, model, results_dir, **options)


def run_daily_risk(
    features: DataFrame,
    signals: DataFrame | None,
    model: RiskModel | str,
    results_dir: str,
    *,
    no_sentiment: bool = False,
    retrain: bool = False,
    crisis: Period | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DailyRunResult:
    """Compute a risk verdict for each instrument's latest day.

    ``model`` is a fitted model, or a directory whose model is reused or refitted as needed. Only
    market features are used if ``no_sentiment`` is set or ``signals`` is None. Results are written
    by :func:`score_and_save_verdicts`. If ``crisis`` is given, that period is also backtested.
    """
    if no_sentiment or signals is None:
        signals = None
        training_df = frames.training_frame(features)
    else:
        training_df = frames.build_sentiment_training_frame(features, signals)

    accuracy = None
    if not isinstance(model, RiskModel):
        with temporary_table(training_df, "frame") as materialized_df:
            model, reason = fit_or_load(
                materialized_df, _get_feature_names(signals), model, settings, retrain
            )
            accuracy = (
                predict(materialized_df, model).agg(evaluation.accuracy()).first()[0]
            )
        log.info(
            "model with %d features (%s), accuracy %s",
            len(model.features),
            reason,
            accuracy,
        )

    verdicts_df = score_and_save_verdicts(features, signals, model, results_dir)
    if crisis is not None:
        backtest_model(training_df, model, results_dir, crisis)
    return DailyRunResult(verdicts_df, accuracy)


def score_and_save_verdicts(
    features: DataFrame, signals: DataFrame | None, model: RiskModel, results_dir: str
) -> DataFrame:
    """Score and explain each instrument's latest day, and return the saved verdicts.

    This overwrites ``verdicts``, ``attributions`` and ``run_report`` in ``results_dir`` and upserts
    ``risk_history``, so reruns do not create duplicates. The feature table is read once.
    """
    feature_names = _get_feature_names(signals)
    model.require_features(feature_names)
    summaries_df = materialize(
        reports.summarize_instruments(features, signals), "instruments"
    )
    scored_df = predict(reports.get_latest_frame_rows(summaries_df, signals), model)
    explained_df = materialize(
        shapley.explain(scored_df, model, feature_names), "verdicts"
    )

    history = RiskHistory(features.sparkSession, results_dir)
    output_tables = {
        "verdicts": _build_verdicts(
            shapley.with_top_feature(explained_df, feature_names), history
        ),
        "attributions": shapley.unpivot_attributions(explained_df, feature_names),
    }

    def write_history_and_report() -> None:
        history.record(explained_df)
        report_df = reports.run_report(
            summaries_df, latest_verdicts(history.latest.read())
        )
        overwrite_table(report_df, files.child(results_dir, "run_report"), "csv")

    saved_tables, _ = run_concurrently(
        features.sparkSession,
        lambda: overwrite_tables(output_tables, results_dir),
        write_history_and_report,
    )
    return saved_tables["verdicts"]


def score_saved_files(
    spark: SparkSession,
    feature_files: str | Mapping[str, str],
    sentiment_path: str,
    model: RiskModel,
) -> DataFrame:
    """Label, lag and score all days in per-instrument feature files.

    ``feature_files`` is a directory of files named by symbol, or a mapping from symbol to path. The
    news signals are derived from the saved daily sentiment; no bars or headlines are needed.
    """
    features = read_feature_files(
        spark, feature_files, ["close_price", *MARKET_FEATURES]
    )
    signals = read_signals(spark, sentiment_path)
    return predict(
        frames.build_sentiment_training_frame(features, signals, ["close_price"]), model
    )


def backtest_model(
    df: DataFrame, model: RiskModel, results_dir: str, period: Period = CRASH_2020
) -> DataFrame:
    """Overwrite ``lead_times`` with each instrument's warning lead time for a crisis period."""
    # Score only the period plus each symbol's latest row, which keeps symbols with no data in the
    # period in the result.
    scored_df = predict(frames.get_latest_rows(df, also=period.condition), model)
    output_path = files.child(results_dir, "lead_times")
    return overwrite_table(period_lead_times(scored_df, period), output_path, "csv")


def _get_feature_names(signals: DataFrame | None) -> tuple[str, ...]:
    return MARKET_FEATURES if signals is None else ALL_FEATURES


def _build_verdicts(explained_df: DataFrame, history: RiskHistory) -> DataFrame:
    """Build the verdicts table, flagging rows that replace a record in the current history."""
    existing_df = history.records.lookup(explained_df.select(*DAY_KEY)).select(
        *DAY_KEY, "run_at"
    )
    return explained_df.join(existing_df, list(DAY_KEY), "left").select(
        *DAY_KEY,
        "risk_label",
        "prediction",
        risk_name("prediction").alias("verdict"),
        *PROBABILITY_COLUMNS,
        "top_feature",
        "top_shapley",
        F.isnotnull("run_at").alias("replaced"),
    )
