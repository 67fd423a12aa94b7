"""Jobs that build feature and signal tables from raw bars."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import (
    OHLCV_COLUMNS,
    DAY_KEY,
    INDICATORS,
    MARKET_FEATURES,
    double_fields_ddl,
)
from riskgauge.jobs.refresh import FeatureStore
from riskgauge.operators import bar_csv, indicators
from riskgauge.operators.bars import (
    clean_bars_between,
    forward_fill_bars,
    get_latest_bars,
    trailing_years_range,
)
from riskgauge.operators.rows import profile_columns, max_row_per_key
from riskgauge.runtime import (
    materialize,
    materialize_partitioned,
    coalesce_small_splits,
)
from riskgauge.sources import files
from riskgauge.sources.bar_files import BarFolder
from riskgauge.sources.saved import overwrite_table, read_saved_table
from riskgauge.sources.upserts import SeriesTable

RAW_BAR_SCHEMA = f"symbol string, trade_date date, {double_fields_ddl(OHLCV_COLUMNS)}"


class ScannedFiles(NamedTuple):
    """Bars parsed from a raw directory, and the symbols that have at least one bar."""

    bars: DataFrame
    symbols: DataFrame


def scan_bar_files(spark: SparkSession, raw_dir: str, output_dir: str) -> ScannedFiles:
    """Parse the bars in ``raw_dir`` and write files and lines without any to ``rejected_lines``.

    Non-bar lines are materialized in their own partition, so the rejects report and the symbol
    list can be computed without scanning the bars.
    """
    bar_folder = BarFolder(spark, raw_dir)
    file_contents = bar_csv.with_line_count(coalesce_small_splits(bar_folder.texts()))
    parsed_df = bar_csv.parse_lines(file_contents, keep=["line_count"])
    flagged_df = parsed_df.withColumn("is_bar", F.isnotnull("trade_date"))
    lines = materialize_partitioned(flagged_df, "is_bar", "bar-lines")
    bar_lines = lines.filter(lines.is_bar)
    non_bar_lines = lines.filter(~lines.is_bar)
    rejects = bar_csv.extract_rejects(non_bar_lines).union(
        bar_csv.build_empty_file_rejects(bar_folder.empty_files())
    )
    overwrite_table(rejects, files.child(output_dir, "rejected_lines"), "csv")
    bars = bar_csv.extract_bars(bar_lines).drop("line_count", "is_bar")
    return ScannedFiles(bars, bar_csv.find_symbols_with_bars(non_bar_lines))


def get_or_load_bars(
    raw_dir: str, output_dir: str, landed_bars: DataFrame, as_of: date
) -> DataFrame:
    """Return clean bars from each symbol's raw file, falling back to landed bars up to ``as_of``.

    A symbol's landed history is loaded once and cached under ``raw_dir``; the raw files are never
    modified. The ``origin`` column records which source a symbol's bars came from.
    """
    spark = landed_bars.sparkSession
    file_bars, symbols = scan_bar_files(spark, raw_dir, output_dir)
    # Materializing gives Spark size statistics, so it can broadcast this below if it is small.
    file_symbols = materialize(symbols, "symbols")
    cache_table = SeriesTable(spark, files.child(raw_dir, "_loaded"), RAW_BAR_SCHEMA)
    known_symbols = file_symbols.union(cache_table.read().select("symbol").distinct())
    cache_table.append(
        get_latest_bars(landed_bars, *trailing_years_range(as_of)).join(
            known_symbols, "symbol", "left_anti"
        )
    )

    deduped_file_bars = max_row_per_key(file_bars, DAY_KEY, ["line_no"]).drop("line_no")
    fallback_bars = cache_table.read().join(file_symbols, "symbol", "left_anti")
    return forward_fill_bars(
        deduped_file_bars.withColumn("origin", F.lit("stored")).unionByName(
            fallback_bars.withColumn("origin", F.lit("loaded"))
        )
    )


def build_market_features(
    raw_dir: str,
    output_dir: str,
    landed_bars: DataFrame,
    as_of: date,
    file_format: str = "csv",
) -> DataFrame:
    """Overwrite ``market_features`` in ``output_dir`` from raw or landed bars and read it back."""
    bars = get_or_load_bars(raw_dir, output_dir, landed_bars, as_of).drop("origin")
    features_dir = files.child(output_dir, "market_features")
    return overwrite_table(indicators.market_features(bars), features_dir, file_format)


def read_features(
    spark: SparkSession, features_path: str, needed: Sequence[str] = MARKET_FEATURES
) -> DataFrame:
    """Read a saved feature table or ``FeatureStore`` with all its columns, including any labels.

    The ``needed`` columns are required and are read as doubles, including user-defined ones.
    """
    feature_store = FeatureStore(spark, features_path)
    if feature_store.table.exists():
        return feature_store.read().drop("bar_no")
    numeric_columns = dict.fromkeys([*OHLCV_COLUMNS, *INDICATORS, *needed])
    schema = f"symbol string, trade_date date, {double_fields_ddl(numeric_columns)}, risk_label int"
    return read_saved_table(
        spark, features_path, schema, [*DAY_KEY, *needed], keep_others=True
    )


def chart_series(spark: SparkSession, features_path: str) -> DataFrame:
    """Return the price and indicator series of a saved feature table in long format."""
    return indicators.unpivot_indicators(
        read_features(spark, features_path, indicators.CHART_COLUMNS)
    )


def explore_market_signals(
    landed_bars: DataFrame, start: date, end: date, output_dir: str
) -> DataFrame:
    """Write ``market_signals`` and their ``signal_profile`` for dates in ``[start, end)``."""
    signals = indicators.compute_exploratory_signals(
        clean_bars_between(landed_bars, start, end)
    )
    saved_signals = overwrite_table(
        signals, files.child(output_dir, "market_signals"), "csv"
    )
    profile = profile_columns(
        saved_signals, [name for name in saved_signals.columns if name not in DAY_KEY]
    )
    overwrite_table(profile, files.child(output_dir, "signal_profile"), "csv")
    return saved_signals
