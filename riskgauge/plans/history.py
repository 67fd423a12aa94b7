"""Queries on recorded predictions: history, evaluation metrics and warning backtests."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgauge.columns import DAY_KEY, PROBABILITY_COLUMNS, double_fields_ddl
from riskgauge.functions.scalars import timestamp_ntz_literal
from riskgauge.jobs.exports import ExportPaths, export_results
from riskgauge.jobs.history import RiskHistory
from riskgauge.operators import backtest, evaluation, history, outcomes, reports
from riskgauge.operators.folds import collect_folds
from riskgauge.operators.indicators import CHART_COLUMNS
from riskgauge.plans.features import market_features
from riskgauge.plans.news import load_distinct_headlines
from riskgauge.plans.regimes import labelled_features
from riskgauge.plans.sentiment import supplied_tone_model
from riskgauge.runtime import materialize, create_scratch_dir
from riskgauge.sources import formats
from riskgauge.sources.landing import deliveries
from riskgauge.sources.saved import overwrite_table
from riskgauge.sources.tables import read_table
from riskgauge.streaming.predictions import VerdictCountStream

_EXPORT_ROW_SCHEMA = (
    f"table_name string, symbol string, row_date date, {double_fields_ddl(CHART_COLUMNS)}, sent_mean double,"
    f" sent_volatility double, headline_count bigint, prediction int, {double_fields_ddl(PROBABILITY_COLUMNS)}"
)


def risk_history_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the risk log in batches and return the stored history: one row per symbol and day."""
    store = RiskHistory(spark, create_scratch_dir(spark, "history"))
    for batch in deliveries(
        read_table(spark, data_dir, "risk_log"), "run_at", num_batches
    ):
        store.apply_log(batch)
    return store.records.read().select(
        *DAY_KEY, "entry_id", "prediction", *PROBABILITY_COLUMNS
    )


def latest_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verdict for each instrument in the history."""
    return history.latest_verdicts(read_table(spark, data_dir, "risk_log"))


def stream_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the risk log as a stream and count instruments per day and predicted class."""
    job = VerdictCountStream(spark, create_scratch_dir(spark, "count-stream"))
    return job.replay(read_table(spark, data_dir, "risk_log"), "run_at")


def risk_regime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded predictions joined with prices and true regimes for the dashboard."""
    predictions = _load_labelled_predictions(spark, data_dir)
    return predictions.select(
        *DAY_KEY, "close_price", "risk_label", "prediction", "p_high"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded predictions by true and predicted class."""
    return evaluation.confusion_matrix(_load_labelled_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the recorded predictions, with accuracy and averages."""
    return evaluation.classification_report(confusion_matrix(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed rate of High days in ten equal-width bins of predicted High probability."""
    return evaluation.compute_calibration(_load_labelled_predictions(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recorded predictions per walk-forward fold against a persistence baseline."""
    records = history.deduplicate_history(read_table(spark, data_dir, "risk_log"))
    daily_counts = evaluation.aggregate_daily_counts(
        labelled_features(spark, data_dir), records
    )
    materialized_counts = materialize(daily_counts, "tallies")
    folds = collect_folds(
        materialized_counts.filter("frame_rows > 0"), weight="frame_rows"
    )
    return evaluation.compute_period_metrics(materialized_counts, folds)


def crisis_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days from the first High warning to the first High day, per instrument and crisis."""
    windows = read_table(spark, data_dir, "crisis_windows")
    valid_entries = history.filter_valid_entries(
        read_table(spark, data_dir, "risk_log")
    )
    return backtest.window_lead_times(
        _load_labelled_predictions(spark, data_dir), windows, valid_entries
    )


def crisis_lead_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise warning outcomes, early warning counts and lead times per crisis."""
    windows = read_table(spark, data_dir, "crisis_windows")
    return backtest.summarize_lead_times(crisis_lead_time(spark, data_dir), windows)


def crisis_peak_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days from the first High warning to peak volatility, per instrument and crisis."""
    windows = read_table(spark, data_dir, "crisis_windows")
    return backtest.peak_lead_times(
        _load_labelled_predictions(spark, data_dir), windows
    )


def warning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each streak of High warnings as early, on time, late, open or a false alarm."""
    records = history.deduplicate_history(read_table(spark, data_dir, "risk_log"))
    return backtest.classify_warnings(labelled_features(spark, data_dir), records)


def verdict_market_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 21-day forward return, volatility and drawdown by instrument and predicted class."""
    records = history.deduplicate_history(read_table(spark, data_dir, "risk_log"))
    forward_outcomes = outcomes.compute_forward_outcomes(
        market_features(spark, data_dir), records
    )
    return outcomes.summarize_market_outcomes(forward_outcomes)


def results_export_job(
    spark: SparkSession, data_dir: str, previous_run: date = date(2025, 12, 25)
) -> DataFrame:
    """Return the rows of the exported CSV tables after a run overwrites a previous run's output."""
    timestamp_cols = {
        "daily_bars": "fetched_at",
        "headlines": "landed_at",
        "risk_log": "run_at",
    }
    current = [read_table(spark, data_dir, name) for name in timestamp_cols]
    previous = [
        df.filter(df[ts_col] < timestamp_ntz_literal(previous_run))
        for df, ts_col in zip(current, timestamp_cols.values())
    ]
    paths = ExportPaths.inside(create_scratch_dir(spark, "published"))
    model = supplied_tone_model(spark, data_dir)
    for tables in (previous, current):
        export_results(*tables, model, paths)

    def read_export(table_name: str, path: str) -> DataFrame:
        raw_df = formats.create_reader(spark, "csv").load(path)
        defaults = {"symbol": F.lit(""), "table_name": F.lit(table_name)}
        raw_df = raw_df.withColumnsRenamed(
            dict.fromkeys(("trade_date", "news_date"), "row_date")
        )
        columns = {**defaults, **{name: raw_df[name] for name in raw_df.columns}}
        schema = StructType.fromDDL(_EXPORT_ROW_SCHEMA)
        return raw_df.select(
            *(
                columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema
            )
        )

    return reduce(DataFrame.union, map(read_export, paths._fields, paths))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a per-instrument summary: date range, thresholds, news coverage and verdict."""
    features = market_features(spark, data_dir)
    news = load_distinct_headlines(spark, data_dir)
    summaries = reports.summarize_instruments(features, news)
    report = reports.run_report(summaries, latest_verdict(spark, data_dir))
    return overwrite_table(report, create_scratch_dir(spark, "report"))


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the labelled features with the latest recorded prediction per symbol and day."""
    records = history.deduplicate_history(read_table(spark, data_dir, "risk_log"))
    return history.join_predictions(labelled_features(spark, data_dir), records)
