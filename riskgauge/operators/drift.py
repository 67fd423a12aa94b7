"""Measure feature drift between each fold's training and validation sets.

The Kolmogorov-Smirnov distance is computed from an exact histogram with log-spaced bins, so raw
values are never sorted or shuffled and the result is deterministic. Within a bin, the true distance
can exceed the measured one by at most the smaller of the two sets' proportions in that bin. Bins
where this error bound exceeds the tolerance are subdivided and counted again.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.operators.folds import Fold, with_fold
from riskgauge.runtime import create_small_dataframe

TOLERANCE = 0.002
DECIMALS = 8
DRIFT_SCHEMA = (
    "fold int, feature string, train_rows bigint, valid_rows bigint, train_mean double,"
    " valid_mean double, drift double"
)

# Bins per factor of e for each successive pass. The last resolution reaches double precision.
_RESOLUTIONS = (2.0**8, 2.0**16, 2.0**24, 2.0**32, 2.0**40, 2.0**48)


def compute_feature_drift(
    df: DataFrame, folds: Sequence[Fold], feature_cols: Sequence[str]
) -> DataFrame:
    """Compute training and validation row counts, means and KS distance per fold and feature.

    ``df`` should be materialized, as it is scanned once per pass.
    """
    refined_bins: list[list[float]] = []
    for _ in _RESOLUTIONS:
        rows, bins_to_refine = [], set()
        for feature_idx, bins in _aggregate_grid_cells(
            df, folds, feature_cols, refined_bins
        ).groupby("place"):
            by_bin = bins.groupby("point")
            is_multivalued = by_bin["low"].min() < by_bin["high"].max()
            for fold in folds:
                splits = bins[bins["fold"] < fold.fold], bins[bins["fold"] == fold.fold]
                sizes = [split["rows"].sum() for split in splits]
                means = [
                    split["total"].sum() / size for split, size in zip(splits, sizes)
                ]
                train_pmf, valid_pmf = (
                    split.groupby("point")["rows"]
                    .sum()
                    .reindex(is_multivalued.index, fill_value=0)
                    / size
                    for split, size in zip(splits, sizes)
                )
                ks_distance = min(1.0, (train_pmf - valid_pmf).cumsum().abs().max())
                rows.append(
                    (fold.fold, feature_cols[feature_idx], *sizes, *means, ks_distance)
                )
                bins_to_refine.update(
                    is_multivalued.index[
                        is_multivalued & (np.minimum(train_pmf, valid_pmf) > TOLERANCE)
                    ]
                )
        if not bins_to_refine:
            break
        refined_bins.append(sorted(bins_to_refine))
    return create_small_dataframe(df.sparkSession, rows, DRIFT_SCHEMA)


def _aggregate_grid_cells(
    df: DataFrame,
    folds: Sequence[Fold],
    feature_cols: Sequence[str],
    refined_bins: list[list[float]],
) -> pd.DataFrame:
    """Collect the count, sum, min and max per feature, bin and fold.

    Fold 0 holds the dates before the first validation period. The result is safe to collect: each
    feature spans a few thousand bins regardless of the row count.
    """
    unpivoted = with_fold(df, folds).select(
        F.zeroifnull("fold").alias("fold"),
        F.posexplode(F.array(*feature_cols)).alias("place", "value"),
    )
    rounded = F.rint(unpivoted.value * 10.0**DECIMALS)
    binned = unpivoted.withColumn("scaled", F.signum(rounded) * F.log1p(F.abs(rounded)))
    coarse_edge, *finer_edges = (
        F.floor(binned.scaled * steps) / steps for steps in _RESOLUTIONS
    )
    binned = binned.withColumn("point", coarse_edge)
    for parent_edges, fine_edge in zip(refined_bins, finer_edges):
        edge = F.col("point")
        binned = binned.withColumn(
            "point", F.when(edge.isin(parent_edges), fine_edge).otherwise(edge)
        )
    histogram = binned.groupBy("place", "point", "fold").agg(
        F.count("*").alias("rows"),
        F.sum("value").alias("total"),
        F.min(rounded).alias("low"),
        F.max(rounded).alias("high"),
    )
    return histogram.toArrow().to_pandas()
