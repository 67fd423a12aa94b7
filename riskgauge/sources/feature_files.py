"""Read and write feature tables stored as one CSV file per instrument, without a symbol column.

The first column is the date, regardless of its header. Open, High, Low, Close, Volume and the
indicators follow in any order. A ``risk_label`` column is optional.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import OHLCV_COLUMNS, DAY_KEY, INDICATORS
from riskgauge.operators import bar_csv
from riskgauge.operators.labels import fill_risk_labels
from riskgauge.operators.rows import max_row_per_key, select_with_completeness_marker
from riskgauge.runtime import materialize, coalesce_small_splits, create_small_dataframe
from riskgauge.sources import files
from riskgauge.sources.bar_files import BarFolder, percent_decode, write_bar_files

_CSV_HEADERS = {**bar_csv.HEADER_NAMES, **{name: name for name in INDICATORS}}
_MAX_NAMED_FILES = 10


def write_feature_files(features_df: DataFrame, output_dir: str) -> int:
    """Write each symbol's rows as ``<percent-encoded symbol>.csv``; return the number of files."""
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _CSV_HEADERS
    )
    line = F.concat_ws(",", "trade_date", *fields)
    header = F.lit(",".join(["Date", *_CSV_HEADERS.values()]))
    csv_text = F.concat_ws("\n", header, F.sort_array(F.collect_list(line)), F.lit(""))
    # Repartition first to shuffle numeric values instead of the much larger formatted CSV lines.
    by_symbol = features_df.repartition("symbol").groupBy("symbol")
    return write_bar_files(
        by_symbol.agg(csv_text.alias("csv_text")), output_dir, shards=0
    )


def read_feature_files(
    spark: SparkSession,
    source: str | Mapping[str, str],
    value_cols: Sequence[str] = OHLCV_COLUMNS + INDICATORS,
) -> DataFrame:
    """Read a labelled feature table from a directory or a symbol-to-path mapping.

    Files without labels are labelled from their own volatility. Duplicate dates keep the last line.
    Raises FileNotFoundError for missing files and ValueError for missing columns, listing them.
    Values outside ``value_cols`` are reduced to ``_others``, which marks whether all are present.
    """
    is_mapping = isinstance(source, Mapping)
    paths = list(source.values()) if is_mapping else [source]
    if missing_paths := [str(path) for path in paths if not files.exists(spark, path)]:
        raise FileNotFoundError(
            f"feature files are missing: {', '.join(missing_paths)}"
        )
    csv_df = (
        _read_files_by_symbol(spark, source)
        if is_mapping
        else BarFolder(spark, source).all_texts()
    )
    if not is_mapping:
        csv_df = coalesce_small_splits(csv_df)
    parsed_df = bar_csv.parse_lines(csv_df, _CSV_HEADERS, ["risk_label"])
    selected_cols = [
        name
        for name in parsed_df.columns
        if name not in _CSV_HEADERS or name in (*value_cols, "rv_21")
    ]
    lines_df = materialize(
        select_with_completeness_marker(parsed_df, selected_cols), "feature-lines"
    )
    invalid_headers_df = lines_df.filter(
        "line_no = 1 AND missing_columns != ''"
    ).orderBy("symbol")
    if errors := invalid_headers_df.select("symbol", "missing_columns").take(
        _MAX_NAMED_FILES
    ):
        messages = (
            f"the file of {symbol} lacks columns: {columns}"
            for symbol, columns in errors
        )
        raise ValueError("; ".join(messages))
    # Each symbol's lines already fit in one task, so one shuffle by symbol serves all later steps.
    bars_df = bar_csv.extract_bars(lines_df).repartition("symbol")
    deduped_df = max_row_per_key(bars_df, DAY_KEY, ["line_no"]).drop("line_no")
    return fill_risk_labels(
        deduped_df.withColumn("risk_label", deduped_df.risk_label.try_cast("int"))
    )


def _read_files_by_symbol(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    symbol_uris = [
        (symbol, files.qualify_uri(spark, path)) for symbol, path in paths.items()
    ]
    requested_df = create_small_dataframe(
        spark, symbol_uris, "symbol string, uri string"
    )
    scan_df = spark.read.text(sorted(set(map(str, paths.values()))), wholetext=True)
    contents_df = scan_df.select(F.col("_metadata.file_path").alias("uri"), "value")
    join_condition = _normalize_uri(requested_df.uri) == _normalize_uri(contents_df.uri)
    csv_text = F.coalesce("value", F.lit("")).alias("csv_text")
    return requested_df.join(contents_df, join_condition, "left").select(
        "symbol", csv_text
    )


def _normalize_uri(uri: Column) -> Column:
    """Normalize a URI by decoding percent escapes and removing an empty authority."""
    return F.regexp_replace(percent_decode(uri), "^([^:]+):///", "$1:/")
