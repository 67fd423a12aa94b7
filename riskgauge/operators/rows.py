"""Generic row operations: deduplication, filling, smoothing, previewing and profiling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import quoted
from riskgauge.functions.scalars import finite, record, total
from riskgauge.functions.series import PER_SYMBOL, SeriesSpec
from riskgauge.functions.smoothing import exponential_mean

SortOrder = Sequence[Column | str]


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the maximum row by ``order`` for each key, plus ``aggregates`` over the key's rows.

    This uses an aggregate rather than a window, so duplicates are combined map-side and each input
    partition shuffles only one row per key, even for skewed keys. The other columns break ties.
    """
    return _select_row_per_key(F.max, rows, keys, order, aggregates)


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the minimum row by ``order`` for each key. See :func:`max_row_per_key`."""
    return _select_row_per_key(F.min, rows, keys, order, aggregates)


def _select_row_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    order_cols = [name for name in order if isinstance(name, str)]
    sort_struct = F.struct(
        *order, *(name for name in value_cols if name not in order_cols)
    )
    grouped_df = rows.groupBy(*keys).agg(
        agg_fn(sort_struct).alias("picked"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return grouped_df.select(
        *(f"picked.{name}" if name in value_cols else name for name in output_cols)
    )


def forward_fill(
    rows: DataFrame, columns: Sequence[str], series: SeriesSpec = PER_SYMBOL
) -> DataFrame:
    """Fill nulls in ``columns`` with the series' last non-null value, with no lookback limit."""
    return rows.withColumns({name: series.last_known(name) for name in columns})


def nullify_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return rows.withColumns({name: finite(name) for name in columns})


def is_complete(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Check that a row has no null or NaN in any of ``columns``."""
    missing_flags = (
        F.isnull(quoted(name))
        | (F.isnan(quoted(name)) if dtype in ("float", "double") else False)
        for name, dtype in rows.dtypes
        if name in columns
    )
    return total(flag.cast("int") for flag in missing_flags) == 0


def select_with_completeness_marker(
    rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` plus an ``_others`` marker, null if any other column is null or NaN.

    This allows incomplete rows to be dropped after a shuffle without shuffling unused columns.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    if not other_cols:
        return rows
    marker = F.when(is_complete(rows, other_cols), True).alias("_others")
    return rows.select(
        *(quoted(name) for name in rows.columns if name in columns), marker
    )


def with_exponential_means(
    rows: DataFrame,
    value_col: str,
    spans: Mapping[str, float],
    series: SeriesSpec = PER_SYMBOL,
) -> DataFrame:
    """Add an exponential moving average of the non-null ``value_col`` per entry in ``spans``."""
    temp_cols = {
        "_previous": series.previous(value_col),
        "_position": series.position(),
    }
    ema_cols = {
        name: exponential_mean(series, span, value_col, *temp_cols)
        for name, span in spans.items()
    }
    return rows.withColumns(temp_cols).withColumns(ema_cols).drop(*temp_cols)


def take_first_rows(
    rows: DataFrame, limit: int, series: SeriesSpec = PER_SYMBOL
) -> DataFrame:
    """Return the first ``limit`` rows of each series, numbered from 1 in ``row_no``."""
    return rows.withColumn("row_no", series.position()).filter(F.col("row_no") <= limit)


def profile_columns(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and the count, min, max and mean of finite values per key and column.

    All the numeric ``columns`` are aggregated in a single pass; only the result is unpivoted.
    """
    stats_cols = [
        record(
            present_count=F.count(name),
            min_value=F.min(name),
            max_value=F.max(name),
            mean_value=F.avg(name),
        ).alias(name)
        for name in columns
    ]
    return (
        nullify_non_finite(rows, columns)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *stats_cols)
        .unpivot([*keys, "row_count"], list(columns), "column_name", "figures")
        .select(*keys, "column_name", "row_count", "figures.*")
    )
