"""Deduplicate and clean landed bars into one row per symbol and date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import OHLCV_COLUMNS, DAY_KEY
from riskgauge.functions.scalars import finite, total
from riskgauge.operators.rows import forward_fill, max_row_per_key, nullify_non_finite
from riskgauge.runtime import materialize

# Deduplication keeps the version of each bar that sorts last by these columns.
VERSION_ORDER = ("fetched_at", "bar_id")
HISTORY_YEARS = 10


def trailing_years_range(as_of: date, years: int = HISTORY_YEARS) -> tuple[date, date]:
    """Return the start and exclusive end of the ``years``-year period ending on ``as_of``."""
    end = as_of + timedelta(days=1)
    start = date(end.year - years, end.month, 1) + timedelta(days=end.day - 1)
    return start, end


def filter_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to ``start <= trade_date < end``; either bound may be ``None``."""
    if start is not None:
        df = df.filter(F.col("trade_date") >= start)
    if end is not None:
        df = df.filter(F.col("trade_date") < end)
    return df


def get_latest_bars(
    raw_bars: DataFrame,
    start: date | None = None,
    end: date | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest version of each dated bar, replacing NaN and infinities with null.

    All values come from the same version. ``start`` and the exclusive ``end`` set a date range; use
    :func:`trailing_years_range` for a trailing period. Deduplication is keyed on symbol and date,
    so a repeatedly downloaded symbol is spread across the cluster and still yields one row per day.
    Join on ``symbol`` only after this step: Spark pushes a semi-join or anti-join below the
    aggregation automatically when it can broadcast the other side.
    """
    filtered_bars = filter_date_range(
        raw_bars.filter(F.isnotnull("trade_date")), start, end
    )
    if symbols is not None:
        filtered_bars = filtered_bars.filter(F.col("symbol").isin(list(symbols)))
    versions = filtered_bars.select(*DAY_KEY, *VERSION_ORDER, *OHLCV_COLUMNS)
    latest_bars = max_row_per_key(versions, DAY_KEY, VERSION_ORDER)
    return nullify_non_finite(latest_bars, OHLCV_COLUMNS).drop(*VERSION_ORDER)


def forward_fill_bars(bars: DataFrame) -> DataFrame:
    """Forward-fill missing values and drop bars that are still incomplete."""
    return forward_fill(bars, OHLCV_COLUMNS).dropna(subset=OHLCV_COLUMNS)


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate and forward-fill landed bars into one complete bar per symbol and date."""
    return forward_fill_bars(get_latest_bars(raw_bars))


def clean_bars_between(raw_bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return clean bars from ``start`` (inclusive) to ``end`` (exclusive).

    Earlier bars are only needed for symbols with a missing value on their first date in the range,
    so only those symbols' histories are forward-filled. Later bars are filtered out at the scan.
    """
    bars_in_range = filter_date_range(raw_bars, start, end)
    has_gap = total(finite(name) for name in OHLCV_COLUMNS).isNull()
    first_gap_date = F.min(F.when(has_gap, F.col("trade_date")))
    symbols = bars_in_range.groupBy("symbol").agg(
        (first_gap_date == F.min("trade_date")).alias("gappy")
    )
    # Materialize so that Spark knows the size and can broadcast it in the join below if it is small.
    lookback_symbols = materialize(symbols.filter("gappy"), "symbols")
    prior_bars = get_latest_bars(raw_bars, None, start).join(
        lookback_symbols, "symbol", "left_semi"
    )
    return filter_date_range(
        forward_fill_bars(get_latest_bars(bars_in_range).unionByName(prior_bars)),
        start,
        None,
    )


def audit_landed_bars(raw_bars: DataFrame) -> DataFrame:
    """Count the duplicate, undated, superseded, dropped and clean landed rows per symbol."""
    id_counts = raw_bars.groupBy(
        "symbol", "bar_id", F.isnull("trade_date").alias("undated")
    ).count()
    landing_stats = id_counts.groupBy("symbol").agg(
        F.sum("count").alias("landed_rows"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if("undated").alias("undated_rows"),
        F.count_if(~F.col("undated")).alias("dated_rows"),
    )
    null_count = total(F.isnull(name).cast("int") for name in OHLCV_COLUMNS)
    filled_bars = forward_fill(
        get_latest_bars(raw_bars).withColumn("own_gaps", null_count), OHLCV_COLUMNS
    )
    cleaning_stats = filled_bars.groupBy("symbol").agg(
        F.count("*").alias("days"),
        F.count_if(null_count > 0).alias("dropped_rows"),
        F.count_if(null_count == 0).alias("clean_rows"),
        F.sum(F.when(null_count == 0, F.col("own_gaps"))).alias("filled_values"),
    )
    stats = landing_stats.join(cleaning_stats, "symbol", "left").fillna(0)
    return stats.select(
        "symbol",
        "landed_rows",
        "repeated_rows",
        "undated_rows",
        (stats.dated_rows - stats.days).alias("superseded_rows"),
        "dropped_rows",
        "clean_rows",
        "filled_values",
    )
