"""Metrics for evaluating any table of predictions against the true regimes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import HIGH, RISK_CLASSES
from riskgauge.functions.scalars import log_loss, explode_structs, record, risk_name
from riskgauge.functions.series import PER_SYMBOL
from riskgauge.operators.folds import Fold, with_fold
from riskgauge.operators.history import join_predictions
from riskgauge.runtime import create_small_dataframe

METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
CALIBRATION_BINS = 10


def accuracy() -> Column:
    """Return an aggregate for the fraction of rows where ``prediction`` equals ``risk_label``."""
    return F.avg((F.col("prediction") == F.col("risk_label")).cast("double")).alias(
        "accuracy"
    )


def mean_log_loss() -> Column:
    """Return an aggregate for the mean log loss of the class probabilities."""
    return F.avg(log_loss()).alias("logloss")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count the days for each of the nine combinations of true and predicted class."""
    class_cols = ("risk_label", "prediction")
    days = predictions.select(*class_cols, F.lit(1).alias("day_count")).dropna()
    zero_counts = create_small_dataframe(
        predictions.sparkSession,
        product(RISK_CLASSES, RISK_CLASSES, [0]),
        "risk_label int, prediction int, day_count int",
    )
    return (
        days.union(zero_counts)
        .groupBy(*class_cols)
        .agg(F.sum("day_count").alias("day_count"))
    )


def classification_report(matrix: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from a :func:`confusion_matrix`.

    Three extra rows hold the accuracy and the macro and support-weighted averages. 0/0 yields 0.
    """
    day_count, zero = matrix.day_count, F.lit(0)
    correct_count = F.when(matrix.risk_label == matrix.prediction, day_count).otherwise(
        0
    )
    contributions = [
        record(
            risk_class=matrix.risk_label,
            support=day_count,
            called=zero,
            hits=correct_count,
        ),
        record(risk_class=matrix.prediction, support=zero, called=day_count, hits=zero),
    ]
    support = F.sum("support")
    predicted = F.sum("called")
    true_positives = F.sum("hits")
    f1_score = _safe_divide(2 * true_positives, predicted + support)
    scores = F.array(
        _safe_divide(true_positives, predicted),
        _safe_divide(true_positives, support),
        f1_score,
    )
    per_class = (
        matrix.coalesce(1)
        .select(explode_structs(contributions))
        .groupBy("risk_class")
        .agg(support.alias("support"), scores.alias("scores"))
    )

    # Every report row is a weighted mean over classes. Accuracy equals support-weighted recall.
    unit_weight = F.lit(1)
    recalls = F.array_repeat(per_class.scores[1], len(METRIC_COLUMNS))
    report_rows = [
        record(
            report_line=risk_name("risk_class"),
            weight=unit_weight,
            scores=per_class.scores,
        ),
        record(report_line=F.lit("accuracy"), weight=per_class.support, scores=recalls),
        record(
            report_line=F.lit("macro avg"), weight=unit_weight, scores=per_class.scores
        ),
        record(
            report_line=F.lit("weighted avg"),
            weight=per_class.support,
            scores=per_class.scores,
        ),
    ]
    weighted_means = (
        _safe_divide(
            F.sum(F.col("scores")[index] * F.col("weight")), F.sum("weight")
        ).alias(name)
        for index, name in enumerate(METRIC_COLUMNS)
    )
    return (
        per_class.select("support", explode_structs(report_rows))
        .groupBy("report_line")
        .agg(*weighted_means, support.alias("support"))
    )


def compute_calibration(
    predictions: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean ``p_high`` and the observed High rate per equal-width ``p_high`` bin.

    The two match for a well-calibrated model. Bins are numbered from 0, and rows without a valid
    probability are excluded.
    """
    p_high = F.col("p_high")
    bin_index = (
        F.least(F.floor(p_high * num_bins), F.lit(num_bins - 1))
        .cast("int")
        .alias("band")
    )
    return (
        predictions.filter(p_high.between(0, 1))
        .groupBy(bin_index)
        .agg(
            F.count("*").alias("day_count"),
            F.avg(p_high).alias("mean_p_high"),
            F.avg((F.col("risk_label") == HIGH).cast("double")).alias("high_share"),
        )
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Compute the row count, accuracy and log loss per ``model_name``."""
    row_count = F.count("*").alias("scored_rows")
    return predictions.groupBy("model_name").agg(row_count, accuracy(), mean_log_loss())


def summarize_validation(predictions: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return each fold's row counts and the accuracy and log loss of its out-of-fold predictions."""
    scores = predictions.groupBy("fold").agg(accuracy(), mean_log_loss())
    return _join_fold_scores(scores, folds)


def aggregate_daily_counts(labelled_days: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate the daily counts and sums used by :func:`compute_period_metrics`.

    ``frame_rows`` counts each day's rows in the training frame, so the folds can also be derived
    from this table and the market data is read only once.
    """
    days = labelled_days.withColumn("previous_label", PER_SYMBOL.previous("risk_label"))
    label = F.col("risk_label")
    prediction = F.col("prediction")
    return (
        join_predictions(days, history, "left")
        .withColumn("loss", log_loss())
        .groupBy("trade_date")
        .agg(
            F.count("previous_label").alias("frame_rows"),
            F.count(prediction).alias("scored"),
            F.count_if(prediction == label).alias("hits"),
            F.count_if(prediction.isNotNull() & (days.previous_label == label)).alias(
                "unchanged"
            ),
            F.count("loss").alias("losses"),
            F.sum("loss").alias("loss"),
        )
    )


def compute_period_metrics(daily_counts: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Evaluate recorded predictions per validation period against a persistence baseline.

    The baseline predicts the previous trading day's regime.
    """
    scored_rows = F.sum("scored")
    scores = (
        with_fold(daily_counts, folds)
        .groupBy("fold")
        .agg(
            scored_rows.alias("scored_rows"),
            F.try_divide(F.sum("hits"), scored_rows).alias("accuracy"),
            F.try_divide(F.sum("unchanged"), scored_rows).alias("persistence_accuracy"),
            F.try_divide(F.sum("loss"), F.sum("losses")).alias("logloss"),
        )
    )
    period_metrics = _join_fold_scores(scores, folds).drop("train_rows", "valid_rows")
    return period_metrics.fillna({"scored_rows": 0})


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _join_fold_scores(scores: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Left-join scores to each fold's row counts and add the mean accuracy across folds."""
    fold_sizes = create_small_dataframe(
        scores.sparkSession,
        [(fold.fold, fold.train_rows, fold.valid_rows) for fold in folds],
        "fold int, train_rows bigint, valid_rows bigint",
    )
    mean_accuracy = F.avg("accuracy").over(Window.partitionBy())
    return fold_sizes.join(scores, "fold", "left").withColumn(
        "mean_accuracy", mean_accuracy
    )
