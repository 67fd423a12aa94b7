"""Exact Shapley attributions of a class's margin.

Uses path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): a split on an excluded feature
averages its children, weighted by training row count. A leaf's contribution to a row then depends
only on which of its few path conditions the row satisfies. Attributions are precomputed for every
such pattern, so explaining a batch needs only comparisons and table lookups.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY, HIGH, double_fields_ddl
from riskgauge.functions.scalars import (
    arg_max,
    select_by_index,
    explode_structs,
    record,
)
from riskgauge.models.trees import Columns, Node, RiskModel, to_numpy_columns
from riskgauge.runtime import materialize

SAMPLE_ROWS = 40_000
BAND_WIDTH = 0.02

_quadrature = cache(np.polynomial.legendre.leggauss)


class _PathCondition(NamedTuple):
    """A feature's bounds along a leaf's path, and the fraction of training rows that met them."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


_Path = dict[str, _PathCondition]


def explain(
    df: DataFrame, model: RiskModel, features: Sequence[str], risk_class: int = HIGH
) -> DataFrame:
    """Add ``shapley_<feature>`` columns that, together with ``base_value``, sum to ``margin``.

    Attributions and margin are null for rows with a missing value in any of the model's features.
    """
    model.require_features(features)
    trees = [tree for tree in model.trees if tree.risk_class == risk_class]
    leaves = [leaf for tree in trees for leaf in _iter_leaf_paths(tree.nodes)]
    base_value = math.fsum(
        value * math.prod(condition.share for condition in path.values())
        for value, path in leaves
    )
    tables = [
        (path, value * _build_pattern_table(path)) for value, path in leaves if path
    ]
    output_cols = [*map(_attribution_column_name, features), "margin"]
    feature_checker = RiskModel(model.features, trees=())

    @F.arrow_udf(f"struct<{double_fields_ddl(output_cols)}>")
    def attributions(rows: pa.Array) -> pa.Array:
        columns = to_numpy_columns(pa.RecordBatch.from_struct_array(rows), features)
        totals = _compute_attributions(tables, columns, len(rows))
        margin = sum((tree.output(columns) for tree in trees), np.zeros(len(rows)))
        null_mask = pa.array(np.full(len(rows), feature_checker.lacks_values(columns)))
        return pa.StructArray.from_arrays(
            [*totals.values(), margin], output_cols, mask=null_mask
        )

    explained_df = df.withColumn("explained", attributions(F.struct(*features)))
    return explained_df.select(
        *df.columns, "explained.*", F.lit(base_value).alias("base_value")
    )


def unpivot_attributions(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the attributions to one row per symbol, day and feature."""
    feature_structs = (
        record(
            feature=F.lit(name),
            feature_value=F.col(name),
            shapley_value=F.col(_attribution_column_name(name)),
        )
        for name in features
    )
    return explained_df.select(*DAY_KEY, explode_structs(feature_structs), "base_value")


def with_top_feature(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the top feature by absolute attribution and its Shapley value, breaking ties by name."""
    names = sorted(features)
    shap_cols = [_attribution_column_name(name) for name in names]
    top = arg_max([F.abs(shap_col) for shap_col in shap_cols])
    return explained_df.withColumns(
        {
            "top_feature": F.get(F.lit(names), top),
            "top_shapley": select_by_index(top, shap_cols),
        }
    )


def feature_importance(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute attribution. Empty input returns no rows."""
    rank_window = Window.orderBy(F.desc("mean_abs_shapley"), "feature")
    return (
        unpivot_attributions(explained_df, features)
        .groupBy("feature")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(F.abs("shapley_value")).alias("mean_abs_shapley"),
            F.avg("shapley_value").alias("mean_shapley"),
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )


def summarize_attributions(
    explained_df: DataFrame, features: Sequence[str], band_width: float = BAND_WIDTH
) -> DataFrame:
    """Bin each feature's attributions into bands, with the day count and mean values per band.

    This reduces SHAP summary plot data to a plottable size: the distribution of each feature's
    attributions, and whether high or low values drive them. Band k is centered on
    k * ``band_width``.
    """
    band = F.rint(F.col("shapley_value") / band_width).cast("int").alias("band")
    return (
        unpivot_attributions(explained_df, features)
        .groupBy("feature", band)
        .agg(
            F.count("*").alias("day_count"),
            F.avg("shapley_value").alias("mean_shapley"),
            F.avg("feature_value").alias("mean_feature_value"),
        )
    )


def estimate_importance(
    df: DataFrame,
    model: RiskModel,
    features: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    expected_rows: int | None = None,
) -> DataFrame:
    """Estimate :func:`feature_importance` from a sample of about ``sample_rows`` rows.

    Rows are sampled by a hash of symbol and date, so the sample is deterministic. Sampling error
    depends on the sample size, not the input size. Given ``expected_rows``, an approximate input
    size, a single pass both samples and counts all rows, unless that estimate was far too high.
    """
    expected_rows = df.count() if expected_rows is None else expected_rows
    is_sampled = F.abs(F.xxhash64(*DAY_KEY) / 2.0**63) * expected_rows <= sample_rows
    sampled_cols = [
        F.when(is_sampled, df[name]).alias(name) for name in (*DAY_KEY, *features)
    ]
    counts_df = materialize(df.groupBy(*sampled_cols).count(), "sample")
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    if expected_rows > max(sample_rows, 1.5 * total_rows):
        return estimate_importance(df, model, features, sample_rows, total_rows)
    explained_df = explain(counts_df.dropna(subset="trade_date"), model, features)
    importance_df = feature_importance(explained_df, features).drop("mean_shapley")
    return importance_df.withColumn("row_count", F.lit(total_rows).cast("bigint"))


def _attribution_column_name(feature: str) -> str:
    return f"shapley_{feature}"


def _compute_attributions(
    tables: Sequence[tuple[_Path, np.ndarray]], columns: Columns, n_rows: int
) -> Columns:
    """Compute per-feature attributions for a batch by summing the leaves' pattern table lookups."""

    # Cached because adjacent leaves share most of their conditions.
    @lru_cache(maxsize=64)
    def is_in_range(name: str, lower: float, upper: float) -> np.ndarray:
        return ((columns[name] > lower) & (columns[name] <= upper)).view(np.uint8)

    totals = {name: np.zeros(n_rows) for name in columns}
    for path, table in tables:
        pattern = np.zeros(n_rows, np.min_scalar_type(2 ** len(path)))
        for name, (lower, upper, _) in reversed(path.items()):
            pattern += pattern + is_in_range(name, lower, upper)
        pattern = pattern.astype(np.intp)
        for name, lookup in zip(path, table):
            totals[name] += lookup.take(pattern, mode="clip")
    return totals


def _iter_leaf_paths(nodes: Sequence[Node]) -> Iterator[tuple[float, _Path]]:
    """Yield each leaf's value and its path conditions, merged per feature."""
    stack = [(nodes[0], {})]
    while stack:
        node, path = stack.pop()
        if node.feature is None:
            yield node.leaf_value, path
            continue
        lower, upper, fraction = path.get(node.feature, _PathCondition())
        for child, bounds in (
            (nodes[node.left_node], (lower, min(upper, node.threshold))),
            (nodes[node.right_node], (max(lower, node.threshold), upper)),
        ):
            condition = _PathCondition(
                *bounds, fraction * child.train_rows / node.train_rows
            )
            stack.append((child, {**path, node.feature: condition}))


def _build_pattern_table(path: _Path) -> np.ndarray:
    """Build the attribution lookup table for a leaf of value 1, indexed by feature and pattern.

    Bit i of a pattern is set if condition i is met. A Shapley value is a feature's expected
    marginal contribution when each other feature is included with probability t, integrated over t
    from 0 to 1. The integrand is a polynomial in t, so Gaussian quadrature is exact.
    """
    n_features = len(path)
    fractions = np.array([condition.share for condition in path.values()])[:, None]
    deltas = (
        np.arange(2**n_features) >> np.arange(n_features)[:, None] & 1
    ) - fractions
    points, weights = _quadrature((n_features + 1) // 2)
    factors = fractions[..., None] + deltas[..., None] * (points + 1) / 2
    return deltas * ((factors.prod(axis=0) / factors) @ weights / 2)
