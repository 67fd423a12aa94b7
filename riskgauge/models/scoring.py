"""Batch scoring of DataFrames with risk models.

A production model has 1,500 trees, far beyond the limits of JVM code generation, so trees are
evaluated with NumPy over Arrow batches. Only feature columns are sent to Python, with no shuffle.
"""

import math
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgauge.columns import (
    MARGIN_COLUMNS,
    PROBABILITY_COLUMNS,
    RISK_CLASSES,
    double_fields_ddl,
    quoted,
)
from riskgauge.functions.scalars import MIN_PROBABILITY, arg_max, softmax
from riskgauge.models.trees import RiskModel, to_numpy_columns, probabilities


def predict(df: DataFrame, model: RiskModel, prefix: str = "") -> DataFrame:
    """Add ``prediction`` and the three class probability columns, prefixed with ``prefix``.

    The outputs are null for rows with a missing value in any of the model's features.
    """
    return predict_with_selected_model(df, F.lit(0), {0: model}, prefix)


def predict_with_selected_model(
    df: DataFrame, model_key: Column, models: Mapping[int, RiskModel], prefix: str = ""
) -> DataFrame:
    """Like :func:`predict`, selecting each row's model by ``model_key``; null if none matches."""
    features = _get_required_features(df, models.values())

    @F.arrow_udf(f"struct<{double_fields_ddl(MARGIN_COLUMNS)}>")
    def margins(rows: pa.Array) -> pa.Array:
        model_keys, *values = (
            field.to_numpy(zero_copy_only=False) for field in rows.flatten()
        )
        columns = dict(zip(features, values))
        result = np.zeros((len(MARGIN_COLUMNS), len(rows)))
        null_mask = np.ones(len(rows), bool)
        for key, model in models.items():
            row_indices = np.flatnonzero(
                (model_keys == key) & ~model.lacks_values(columns)
            )
            null_mask[row_indices] = False
            model_inputs = {name: columns[name][row_indices] for name in model.features}
            result[:, row_indices] = model.margins(model_inputs, len(row_indices))
        return pa.StructArray.from_arrays(
            list(result), MARGIN_COLUMNS, mask=pa.array(null_mask)
        )

    inputs = (
        F.col(quoted(name)).alias(f"feature_{n}") for n, name in enumerate(features)
    )
    scored_df = df.withColumn(
        "_margins", margins(F.struct(model_key.alias("choice"), *inputs))
    )
    return _margins_to_predictions(scored_df, prefix)


def predict_per_symbol(df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Like :func:`predict`, using the model in ``trees_df`` whose name matches each row's symbol.

    The number of models grows with the data, so they are cogrouped with their rows, not broadcast.
    """

    def score_group(rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        margins = [pa.nulls(len(rows), pa.float64())] * len(MARGIN_COLUMNS)
        if len(model_rows):
            model = RiskModel.from_arrow(model_rows)
            columns = to_numpy_columns(rows, model.features)
            null_mask = np.full(len(rows), model.lacks_values(columns))
            margins = [
                pa.array(m, mask=null_mask) for m in model.margins(columns, len(rows))
            ]
        return pa.table(
            [*rows.columns, *margins], [*rows.column_names, *MARGIN_COLUMNS]
        )

    schema = StructType(
        [*df.schema, *StructType.fromDDL(double_fields_ddl(MARGIN_COLUMNS))]
    )
    cogrouped = df.groupBy("symbol").cogroup(trees_df.groupBy("model_name"))
    scored_df = cogrouped.applyInArrow(score_group, schema)
    return _margins_to_predictions(
        scored_df.withColumn("_margins", F.struct(*MARGIN_COLUMNS)).drop(
            *MARGIN_COLUMNS
        )
    )


def compute_staged_metrics(df: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Compute log loss and accuracy per model and boosting round; both are null for empty input."""
    return _compute_staged_losses(df, models, F.lit(0), parts=1).select(
        "model_name",
        "boost_round",
        "row_count",
        F.try_divide("loss", "row_count").alias("logloss"),
        F.try_divide("hits", "row_count").alias("accuracy"),
    )


def compute_loss_curve(df: DataFrame, model: RiskModel, training: Column) -> DataFrame:
    """Compute the loss per boosting round, starting with uniform class probabilities at round 0.

    Rows matching ``training`` give the class-weighted loss that fitting minimizes, which is the
    macro average of the per-class mean losses. The other rows give an unweighted validation loss.
    """
    n_classes = len(RISK_CLASSES)
    group_id = F.when(training, F.col("risk_label")).otherwise(n_classes)
    stage = F.col("boost_round")
    n_rows = F.col("row_count")
    is_train = F.col("part") < n_classes
    rounds_with_baseline = F.when(stage == 1, F.lit([0, 1])).otherwise(F.array(stage))
    loss = F.when(stage == 0, n_rows * math.log(n_classes)).otherwise(F.col("loss"))
    return (
        _compute_staged_losses(df, {"": model}, group_id, parts=n_classes + 1)
        .withColumn("boost_round", F.explode(rounds_with_baseline))
        .groupBy("boost_round")
        .agg(
            F.sum(F.when(is_train, n_rows)).alias("train_rows"),
            F.sum(F.when(~is_train, n_rows)).alias("valid_rows"),
            F.avg(F.when(is_train, F.try_divide(loss, n_rows))).alias("train_logloss"),
            F.avg(F.when(~is_train, F.try_divide(loss, n_rows))).alias("valid_logloss"),
        )
    )


def _compute_staged_losses(
    df: DataFrame, models: Mapping[str, RiskModel], group_id: Column, parts: int
) -> DataFrame:
    """Aggregate row count, correct predictions and log loss per model, boosting round and group.

    ``group_id`` ranges from 0 to ``parts`` - 1. All rounds are scored in a single pass, and each
    task emits only its partial aggregates.
    """
    features = _get_required_features(df, models.values())
    stages = sorted(
        {(name, tree.boost_round) for name, m in models.items() for tree in m.trees}
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {stage: np.zeros((3, parts)) for stage in stages}
        for batch in batches:
            columns = to_numpy_columns(batch, batch.column_names)
            labels = columns["risk_label"]
            row_indices = np.arange(len(batch))
            for name, model in models.items():
                for boost_round, margins in model.staged_margins(columns, len(batch)):
                    p = np.maximum(
                        probabilities(margins)[labels, row_indices], MIN_PROBABILITY
                    )
                    row_metrics = None, margins.argmax(axis=0) == labels, -np.log(p)
                    sums[name, boost_round] += [
                        np.bincount(columns["part"], values, parts)
                        for values in row_metrics
                    ]
        rows = [
            (*stage, k, *sums[stage][:, k]) for stage in stages for k in range(parts)
        ]
        names = ["model_name", "boost_round", "part", "rows", "hits", "loss"]
        yield pa.record_batch([list(column) for column in zip(*rows)], names)

    # Union with all-zero aggregates so that every round appears in the result, even on empty input.
    zeros_df = df.sparkSession.createDataFrame(
        pa.Table.from_batches(sum_partition(iter(())))
    )
    return (
        df.select(*features, "risk_label", group_id.alias("part"))
        .mapInArrow(sum_partition, zeros_df.schema)
        .union(zeros_df)
        .groupBy(
            "model_name", F.col("boost_round").cast("int").alias("boost_round"), "part"
        )
        .agg(
            F.sum("rows").cast("bigint").alias("row_count"),
            F.sum("hits").alias("hits"),
            F.sum("loss").alias("loss"),
        )
    )


def _get_required_features(df: DataFrame, models: Collection[RiskModel]) -> list[str]:
    """Return the distinct features used by the models, validating that ``df`` has all of them."""
    for model in models:
        model.require_features(df.columns)
    return list(dict.fromkeys(name for model in models for name in model.features))


def _margins_to_predictions(scored_df: DataFrame, prefix: str = "") -> DataFrame:
    margins = tuple(f"_margins.{name}" for name in MARGIN_COLUMNS)
    outputs = {
        "prediction": arg_max(margins),
        **dict(zip(PROBABILITY_COLUMNS, softmax(margins))),
    }
    prefixed = {prefix + name: column for name, column in outputs.items()}
    return scored_df.withColumns(prefixed).drop("_margins")
