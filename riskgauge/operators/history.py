"""Deduplicate the prediction log into a history and derive views from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY, PROBABILITY_COLUMNS, RISK_CLASSES
from riskgauge.functions.scalars import risk_name
from riskgauge.operators.labels import class_counts
from riskgauge.operators.rows import max_row_per_key


def entry_order() -> list[Column | str]:
    """Return the sort keys for deduplicating by symbol and date; the entry that sorts last is kept.

    Entries from the daily run have a null ``entry_id`` and take precedence over imported entries.
    """
    return [F.isnull("entry_id"), "run_at", "entry_id"]


def filter_valid_entries(log: DataFrame) -> DataFrame:
    """Filter to log entries whose prediction is a valid risk class."""
    return log.filter(_is_valid_prediction())


def failed_entries(log: DataFrame) -> DataFrame:
    """Return the entries with a null or invalid prediction, adding a failure ``reason``."""
    unknown_class_reason = F.concat(
        F.lit("unknown class "), log.prediction.cast("string")
    )
    reason = F.coalesce(unknown_class_reason, F.lit("no prediction"))
    return log.filter(log.prediction.isNull() | ~_is_valid_prediction()).withColumn(
        "reason", reason
    )


def _is_valid_prediction() -> Column:
    return F.col("prediction").isin(*RISK_CLASSES)


def deduplicate_history(log: DataFrame) -> DataFrame:
    """Return the latest valid entry for each symbol and date, with all of its columns."""
    return max_row_per_key(filter_valid_entries(log), DAY_KEY, entry_order())


def with_verdict(predictions: DataFrame) -> DataFrame:
    """Select the prediction columns and add the predicted class name as ``verdict``."""
    verdict = risk_name("prediction").alias("verdict")
    return predictions.select(*DAY_KEY, "prediction", verdict, *PROBABILITY_COLUMNS)


def latest_entry_order() -> list[Column | str]:
    """Return the sort keys for a symbol's entries; the one that sorts last is its current verdict."""
    return ["trade_date", *entry_order()]


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Return each symbol's most recent valid entry from a raw log or a deduplicated history."""
    return max_row_per_key(filter_valid_entries(log), ["symbol"], latest_entry_order())


def latest_verdicts(log: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_entries` formatted as verdicts."""
    return with_verdict(get_latest_entries(log))


def verdict_counts(history: DataFrame) -> DataFrame:
    """Count the symbols predicted in each class per date."""
    return history.groupBy("trade_date").agg(*class_counts(F.col("prediction")))


def join_predictions(
    df: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join recorded predictions to daily market data on symbol and date, never by row position."""
    return df.join(
        history.select(*DAY_KEY, "prediction", *PROBABILITY_COLUMNS), list(DAY_KEY), how
    )
