"""Parse raw CSV text into typed bars, using each file's own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import OHLCV_COLUMNS
from riskgauge.functions.scalars import (
    finite,
    explode_structs,
    parse_leading_date,
    parse_number,
    record,
    total,
)

# Maps each OHLCV column to its name in the raw CSV header.
HEADER_NAMES = dict(zip(OHLCV_COLUMNS, ("Open", "High", "Low", "Close", "Volume")))

_NO_HEADER_REASON = "file has no header"


def parse_lines(
    bar_files: DataFrame,
    header_names: Mapping[str, str] = HEADER_NAMES,
    optional_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each file into one row per line, including the header line.

    ``trade_date`` is set only on lines that parse as a bar; other lines keep their raw text in
    ``unread_text``. ``missing_columns`` lists the required names absent from the file's header. The
    first field is read as the date regardless of its name, and malformed numbers become null, so
    bad content cannot fail the job. ``header_names`` maps each required numeric column to its
    header name; ``optional_cols`` may be absent. File-level columns in ``keep`` are copied to every
    line.
    """
    value_cols = (*header_names, *optional_cols)
    header = F.split(F.regexp_extract("csv_text", r"^([^\n]*?)(?:\r?\n|\z)", 1), ",")
    # A generator parses the header once per file; a projection would be re-evaluated for each line.
    files_with_layout = bar_files.withColumn("header", header).select(
        "symbol",
        "csv_text",
        *keep,
        explode_structs([_parse_header(F.col("header"), header_names, optional_cols)]),
    )
    lines = files_with_layout.select(
        "symbol",
        "places",
        "missing_columns",
        *keep,
        F.posexplode(F.split("csv_text", r"\r?\n")).alias("lines_before", "line"),
    )
    line = F.col("line")
    has_bar = F.isnotnull("trade_date")
    is_parsable = (F.col("lines_before") > 0) & (F.col("missing_columns") == "")
    return (
        lines.withColumn("trade_date", F.when(is_parsable, parse_leading_date(line)))
        .withColumn("fields", F.when(has_bar, F.split(line, ",")))
        .withColumns({name: F.get("fields", f"places.{name}") for name in value_cols})
        .withColumns({name: parse_number(F.col(name)) for name in value_cols})
        .select(
            "symbol",
            (F.col("lines_before") + 1).alias("line_no"),
            "trade_date",
            *(finite(name).alias(name) for name in value_cols),
            "missing_columns",
            F.when(~has_bar, line).alias("unread_text"),
            *keep,
        )
    )


def _parse_header(
    header: Column, header_names: Mapping[str, str], optional_cols: Sequence[str]
) -> Column:
    """Return a struct of each column's field index (0 if absent) and the missing required names."""
    value_headers = F.slice(header, 2, F.size(header))
    positions = {
        column: F.array_position(value_headers, name).cast("int")
        for column, name in (*header_names.items(), *zip(optional_cols, optional_cols))
    }
    missing_names = (
        F.when(positions[column] == 0, name) for column, name in header_names.items()
    )
    return record(
        places=record(**positions), missing_columns=F.concat_ws(",", *missing_names)
    )


def extract_bars(lines: DataFrame) -> DataFrame:
    """Return the lines that parsed as bars, without deduplicating dates or filling nulls."""
    return lines.filter(F.isnotnull("trade_date")).drop(
        "missing_columns", "unread_text"
    )


def with_line_count(bar_files: DataFrame) -> DataFrame:
    """Add ``line_count``, the number of rows that :func:`parse_lines` returns for each file."""
    return bar_files.withColumn(
        "line_count", F.regexp_count("csv_text", F.lit("\n")) + 1
    )


def find_symbols_with_bars(unparsed: DataFrame) -> DataFrame:
    """Find the symbols with at least one bar, using only unparsed lines and their ``line_count``.

    Header lines are always unparsed, so every file is represented. A symbol has a bar if its total
    line count exceeds its number of unparsed lines.
    """
    total_lines = F.sum(F.when(unparsed.line_no == 1, unparsed.line_count))
    symbols = unparsed.groupBy("symbol").agg(
        (total_lines > F.count("*")).alias("has_bars")
    )
    return symbols.filter("has_bars").select("symbol")


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Return rejects with a reason: line 1 of each rejected file and other non-empty bad lines."""
    is_header = lines.line_no == 1
    missing = lines.missing_columns
    text = lines.unread_text
    reason = (
        F.when(is_header & (text == ""), _NO_HEADER_REASON)
        .when(is_header & (missing != ""), F.concat(F.lit("file lacks "), missing))
        .when(~is_header & (missing == "") & (text != ""), "line has no date")
    )
    rejects = lines.select(
        "symbol", "line_no", reason.alias("reason"), text.alias("text")
    )
    return rejects.filter(F.isnotnull("reason"))


def build_empty_file_rejects(symbols: DataFrame) -> DataFrame:
    """Build the :func:`extract_rejects` rows for symbols whose files are known to be empty."""
    return symbols.select("symbol").withColumns(
        {"line_no": F.lit(1), "reason": F.lit(_NO_HEADER_REASON), "text": F.lit("")}
    )


def audit_files(bar_files: DataFrame) -> DataFrame:
    """Report missing columns, line counts, nulls, duplicate dates and the date range per file."""
    null_count = total(F.isnull(name).cast("int") for name in OHLCV_COLUMNS)
    # Repartition the compact file text before exploding it, so one shuffle serves both aggregations.
    lines = parse_lines(bar_files.repartition("symbol"))
    daily_counts = lines.groupBy("symbol", "missing_columns", "trade_date").agg(
        F.count("trade_date").alias("bars"),
        F.count_if((lines.line_no > 1) & (lines.unread_text != "")).alias("skipped"),
        F.sum(F.when(F.isnotnull("trade_date"), null_count).otherwise(0)).alias("gaps"),
    )
    return daily_counts.groupBy("symbol", "missing_columns").agg(
        F.sum("bars").alias("bar_lines"),
        F.sum("skipped").alias("skipped_lines"),
        F.sum("gaps").alias("null_values"),
        (F.sum("bars") - F.count("trade_date")).alias("repeated_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
