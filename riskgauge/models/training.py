"""Fit the risk classifier as a sequence of Spark aggregations.

One aggregation computes the bin edges. Rows are then binned within their partitions, and Spark sums
their histograms once per tree level. For a large DataFrame, only the compact binned rows are
shuffled, into equal-sized partitions. Models trained on subsets of the same DataFrame, such as
validation folds, share all of these passes.
"""

from collections.abc import Callable, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import MARKET_FEATURES, RISK_CLASSES, quoted, require_columns
from riskgauge.functions.scalars import total
from riskgauge.models import binning
from riskgauge.models.boosting import (
    BinnedRows,
    FitSpec,
    InMemoryRows,
    balanced_class_weights,
    boost,
)
from riskgauge.models.distributed import DistributedRows
from riskgauge.models.trees import (
    MODEL_SCHEMA,
    BoostingSettings,
    RiskModel,
    to_numpy_columns,
)

# The fits that train on a row are encoded as a bitmask in one bigint.
MAX_FITS = 63


def fit_model(
    frame: DataFrame,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> RiskModel:
    """Fit one model that predicts ``risk_label`` from ``features``, with balanced class weights.

    The input is scanned twice, so pass a materialized DataFrame.
    """
    return fit_models(frame, [F.lit(True)], features, settings)[0]


def fit_models(
    frame: DataFrame,
    conditions: Sequence[Column],
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
    initial_models: Sequence[RiskModel] = (),
    on_round_end: Callable[[list[RiskModel]], None] = lambda models: None,
) -> list[RiskModel]:
    """Fit one model per condition on the matching rows, sharing one Spark job per tree level.

    Each model derives its bins and class weights from its own rows, so it matches a separate fit.
    ``initial_models`` warm-starts training: their trees are kept and only the remaining rounds are
    fitted. ``on_round_end`` is called with the current models after each round.
    """
    training_df = prepare_training_rows(frame, conditions, features)
    initial_trees = [initial.trees for initial in initial_models] or [()] * len(
        conditions
    )
    models = [RiskModel(tuple(features), trees, settings) for trees in initial_trees]
    bin_stats = binning.compute_edges_and_class_counts(
        training_df, features, len(conditions), settings.max_bins
    )
    fit_specs = [
        FitSpec(edges, balanced_class_weights(class_counts), model)
        for (edges, class_counts), model in zip(bin_stats, models, strict=True)
    ]
    total_rows = int(sum(class_counts.sum() for _, class_counts in bin_stats))
    with closing(DistributedRows(training_df, fit_specs, total_rows)) as data:
        for models in boost(data, fit_specs, settings):
            on_round_end(models)
    return models


def prepare_training_rows(
    frame: DataFrame, conditions: Sequence[Column], features: Sequence[str]
) -> DataFrame:
    """Select features named by index, ``risk_label`` and a ``fits`` bitmask of conditions met."""
    require_columns(frame, [*features, "risk_label"], "the training frame")
    if not 1 <= len(conditions) <= MAX_FITS:
        raise ValueError(f"between 1 and {MAX_FITS} models can be fitted together")
    feature_cols = (
        F.col(quoted(f)).cast("double").alias(f"feature_{i}")
        for i, f in enumerate(features)
    )
    bits = (
        F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)
    )
    return frame.select(
        *feature_cols, "risk_label", total(bits).cast("bigint").alias("fits")
    )


def fit_symbol_models(
    frame: DataFrame,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit one model per symbol and return the trees, with the symbol as the model name.

    A symbol has one row per day, so each group's size is bounded by the date range.
    """
    require_columns(frame, [*features, "risk_label"], "the training frame")

    def fit_symbol(table: pa.Table) -> pa.Table:
        columns = to_numpy_columns(table, [*features, "risk_label"])
        edges = {
            f: binning.compute_edges_from_values(columns[f], settings.max_bins)
            for f in features
        }
        weights = balanced_class_weights(
            np.bincount(columns["risk_label"], minlength=len(RISK_CLASSES))
        )
        fit_spec = FitSpec(edges, weights, RiskModel(tuple(features), ()))
        data = InMemoryRows(
            BinnedRows.from_values(columns, columns["risk_label"], fit_spec)
        )
        *_, (model,) = boost(data, [fit_spec], settings)
        return model.to_arrow(table["symbol"][0].as_py())

    by_symbol = frame.select("symbol", *features, "risk_label").groupBy("symbol")
    return by_symbol.applyInArrow(fit_symbol, MODEL_SCHEMA)
