"""Walk-forward validation with expanding-window folds, split by date to avoid lookahead."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY
from riskgauge.functions.scalars import explode_structs, record
from riskgauge.functions.series import PER_SYMBOL, TRADING_DAYS
from riskgauge.operators.labels import cut_points, cut_point_columns, classify_regime

FOLD_COUNT = 5


class Fold(NamedTuple):
    """Date boundaries and row counts of one fold."""

    fold: int
    train_end: date
    valid_start: date
    valid_end: date
    train_rows: int
    valid_rows: int

    @property
    def training(self) -> Column:
        """Filter condition for this fold's training rows."""
        return F.col("trade_date") < self.valid_start

    @property
    def validation(self) -> Column:
        """Filter condition for this fold's validation rows."""
        return F.col("trade_date").between(self.valid_start, self.valid_end)


def walk_forward_folds(
    df: DataFrame, num_folds: int = FOLD_COUNT, weight: str | None = None
) -> DataFrame:
    """Return one row per fold, with the fields of :class:`Fold`.

    The most recent distinct dates are split into ``num_folds`` equal blocks. Each fold validates on
    one block and trains on all earlier dates. All symbols share the same boundaries, which are
    computed from one row per date so that ``df`` itself is never sorted. For pre-aggregated input,
    ``weight`` names the column holding the number of source rows each row represents.
    """
    daily_counts = df.groupBy("trade_date").agg(F.sum(weight or F.lit(1)).alias("rows"))
    # A sentinel row with a null date makes the minimum date count check run even on empty input.
    sentinel = df.sparkSession.range(1, numPartitions=1).toDF("rows")
    calendar = daily_counts.unionByName(sentinel, allowMissingColumns=True).withColumns(
        {
            "dates": TRADING_DAYS.whole(F.count("trade_date")),
            "dates_so_far": TRADING_DAYS.running(F.count("trade_date")),
            "previous_date": TRADING_DAYS.previous("trade_date"),
            "earlier_rows": TRADING_DAYS.running(F.sum("rows"), through=-1),
        }
    )
    num_dates = calendar.dates
    blocks_after = F.floor(
        (num_dates - calendar.dates_so_far) / F.floor(num_dates / (num_folds + 1))
    )
    error_message = F.format_string(
        f"{num_folds} folds need at least {num_folds + 1} dates, found %d", num_dates
    )
    fold = F.when(num_dates > num_folds, num_folds - blocks_after).otherwise(
        F.raise_error(error_message)
    )
    return (
        calendar.withColumn("fold", fold.cast("int"))
        .filter(F.col("fold") >= 1)
        .groupBy("fold")
        .agg(
            F.min("previous_date").alias("train_end"),
            F.min("trade_date").alias("valid_start"),
            F.max("trade_date").alias("valid_end"),
            F.min("earlier_rows").alias("train_rows"),
            F.sum("rows").alias("valid_rows"),
        )
    )


def collect_folds(
    df: DataFrame, num_folds: int = FOLD_COUNT, weight: str | None = None
) -> list[Fold]:
    """Collect the rows of :func:`walk_forward_folds`, sorted by fold number."""
    return sorted(
        Fold(*row) for row in walk_forward_folds(df, num_folds, weight).collect()
    )


def with_fold(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Add the ``fold`` whose validation period contains each row's date, or null if none does."""
    return df.withColumn(
        "fold", F.coalesce(*(F.when(f.validation, f.fold) for f in folds))
    )


def class_weights(
    df: DataFrame, folds: Sequence[Fold], weight: str | None = None
) -> DataFrame:
    """Compute balanced class weights for each fold's fit and for the final fit on all rows."""
    row_weight = F.col(weight) if weight else F.lit(1)
    conditions = [*(fold.training for fold in folds), F.lit(True)]
    fit_counts = (
        record(fit_no=F.lit(fit_no), class_rows=F.sum(F.when(is_training, row_weight)))
        for fit_no, is_training in enumerate(conditions, 1)
    )
    class_counts = (
        df.groupBy("risk_label")
        .agg(explode_structs(fit_counts))
        .filter(F.col("class_rows") > 0)
    )
    class_weight = (
        F.avg("class_rows").over(Window.partitionBy("fit_no")) / class_counts.class_rows
    )
    return class_counts.select(
        "fit_no", "risk_label", "class_rows", class_weight.alias("class_weight")
    )


def relabel_without_lookahead(
    labelled_days: DataFrame, folds: Sequence[Fold]
) -> DataFrame:
    """Relabel each validation row using cut points from its fold's training period only.

    Where ``past_label`` differs from ``risk_label``, the full-history label has lookahead bias.
    """
    training_cuts = (
        F.when(
            fold.validation,
            PER_SYMBOL.whole(cut_points(F.when(fold.training, labelled_days.rv_21))),
        )
        for fold in folds
    )
    days = with_fold(labelled_days, folds).withColumns(
        {"cuts": F.coalesce(*training_cuts), "row_no": PER_SYMBOL.position()}
    )
    past_label = classify_regime(days.cuts).alias("past_label")
    return days.filter(days.fold.isNotNull() & (days.row_no > 1)).select(
        *DAY_KEY, "fold", *cut_point_columns(days.cuts), past_label, "risk_label"
    )
