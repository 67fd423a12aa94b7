"""Queries on raw and landed bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskgauge.columns import OHLCV_COLUMNS
from riskgauge.jobs import market
from riskgauge.operators import bar_csv, bars
from riskgauge.operators.rows import profile_columns
from riskgauge.runtime import create_scratch_dir
from riskgauge.sources.bar_files import write_bar_files
from riskgauge.sources.tables import read_table

AS_OF_DATE = date(2025, 12, 31)


def restore_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived ``bar_files`` into a new raw directory and return its path."""
    raw_dir = create_scratch_dir(spark, "raw-bars")
    write_bar_files(read_table(spark, data_dir, "bar_files"), raw_dir)
    return raw_dir


def bars_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each instrument's CSV file, in any header format; invalid values become null."""
    raw_dir = restore_raw_folder(spark, data_dir)
    return market.scan_bar_files(spark, raw_dir, create_scratch_dir(spark, "scan")).bars


def bar_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each stored bar file."""
    return bar_csv.audit_files(read_table(spark, data_dir, "bar_files"))


def bars_history(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = bars.trailing_years_range(AS_OF_DATE),
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest version of each bar in a range (default: trailing ten years), unfilled."""
    return bars.get_latest_bars(
        read_table(spark, data_dir, "daily_bars"), *date_range, symbols
    )


def bars_materialize(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return clean bars from each instrument's stored file, or from a one-time history load."""
    raw_dir = restore_raw_folder(spark, data_dir)
    landed = read_table(spark, data_dir, "daily_bars")
    return market.get_or_load_bars(
        raw_dir, create_scratch_dir(spark, "bars"), landed, as_of
    )


def bars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete bar per instrument and day: the latest version, forward-filled."""
    return bars.clean_bars(read_table(spark, data_dir, "daily_bars"))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instrument's landed bars by cleaning outcome."""
    return bars.audit_landed_bars(read_table(spark, data_dir, "daily_bars"))


def bar_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed bars' numeric columns per instrument: completeness, range and mean."""
    return profile_columns(
        read_table(spark, data_dir, "daily_bars"), OHLCV_COLUMNS, ["symbol"]
    )
