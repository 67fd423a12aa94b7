"""Quantile binning of the training features.

Bin edges lie on a logarithmic grid with 0.4% steps that becomes linear near zero. Row counts per
grid point are exact and compact, so the edges do not depend on sampling or partitioning.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import RISK_CLASSES
from riskgauge.models.trees import to_numpy_columns

BinEdges = Mapping[str, np.ndarray]

_GRID_STEPS = 256
_GRID_UNIT = 1e-6


def compute_edges_and_class_counts(
    df: DataFrame, features: Sequence[str], num_fits: int, max_bins: int
) -> list[tuple[BinEdges, np.ndarray]]:
    """Compute each fit's upper bin edges per feature (excluding the last bin) and class counts.

    ``df`` has the features, ``risk_label`` and ``fits``, a bitmask with bit k set if fit k trains on
    the row. All fits share a single pass over the data, and each uses only its own rows' counts.
    """
    grid_point_cols = (
        F.rint(F.signum(name) * F.log1p(F.abs(name) / _GRID_UNIT) * _GRID_STEPS)
        for name in df.columns[: len(features)]
    )
    values = F.array(df.risk_label.cast("double"), *grid_point_cols)
    exploded_df = df.select("fits", F.posexplode(values).alias("column", "point"))
    # Safe to collect: all doubles map to under 400,000 grid points, and a feature uses a few thousand.
    counts_table = (
        exploded_df.groupBy("fits", "column", "point")
        .count()
        .toArrow()
        .sort_by("point")
    )
    fit_bitmasks, *arrays = to_numpy_columns(
        counts_table, counts_table.column_names
    ).values()
    fit_masks = (fit_bitmasks >> fit_index & 1 > 0 for fit_index in range(num_fits))
    return [
        _build_binning(features, *(array[mask] for array in arrays), max_bins)
        for mask in fit_masks
    ]


def _build_binning(
    features: Sequence[str],
    column_ids: np.ndarray,
    points: np.ndarray,
    counts: np.ndarray,
    max_bins: int,
) -> tuple[BinEdges, np.ndarray]:
    labels = points[column_ids == 0]
    if not len(labels):
        raise ValueError("there are no training rows")
    if not np.isin(labels, RISK_CLASSES).all():
        raise ValueError(f"risk_label must be one of {RISK_CLASSES}")
    if np.isnan(points).any():
        incomplete_features = (
            features[column_id - 1]
            for column_id in np.unique(column_ids[np.isnan(points)])
        )
        raise ValueError(
            f"training rows lack values of: {', '.join(incomplete_features)}"
        )
    edges = {}
    for column_id, name in enumerate(features, 1):
        unique_points, starts = np.unique(
            points[column_ids == column_id], return_index=True
        )
        edges[name] = _compute_quantile_edges(
            unique_points,
            np.add.reduceat(counts[column_ids == column_id], starts),
            max_bins,
        )
    return edges, np.bincount(
        labels.astype(int), counts[column_ids == 0], len(RISK_CLASSES)
    )


def compute_edges_from_values(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute the same bin edges as the distributed version, from in-memory values."""
    points = np.rint(
        np.sign(values) * np.log1p(np.abs(values) / _GRID_UNIT) * _GRID_STEPS
    )
    return _compute_quantile_edges(*np.unique(points, return_counts=True), max_bins)


def _compute_quantile_edges(
    points: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Compute approximately equal-frequency bin edges from row counts at ascending grid points."""
    cum_counts = counts.cumsum()
    bin_before, bin_after = (
        rank * max_bins // cum_counts[-1] for rank in (cum_counts - counts, cum_counts)
    )
    grid_edges = (
        points[
            (bin_after > bin_before)
            & (cum_counts < cum_counts[-1])
            & np.isfinite(points)
        ]
        + 0.5
    )
    return np.sign(grid_edges) * np.expm1(np.abs(grid_edges) / _GRID_STEPS) * _GRID_UNIT
