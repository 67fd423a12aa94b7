"""Reader and writer options for lossless Parquet, CSV and JSON round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

# Fields may contain newlines, so CSV files are not splittable and each is read by a single task.
CSV_ROWS_PER_FILE = 100_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT,
    # The default format truncates timestamps to milliseconds.
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}
_READ_OPTIONS = {
    "parquet": {},
    # With an unused null sentinel, an unquoted empty field reads as null and "" as an empty string.
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\0"},
    "json": {},
}
FORMATS = tuple(_READ_OPTIONS)


def writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer for ``rows`` configured for ``file_format``."""
    options = _WRITE_OPTIONS[file_format]
    if file_format == "parquet":
        # Computed doubles rarely repeat, and trying dictionary encoding slows writes by a third.
        double_cols = (name for name, dtype in rows.dtypes if dtype == "double")
        options = {f"parquet.enable.dictionary#{name}": False for name in double_cols}
    elif file_format == "csv":
        options = {**options, "maxRecordsPerFile": CSV_ROWS_PER_FILE}
    return rows.write.format(file_format).options(**options)


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Return a reader configured for ``file_format``."""
    return spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
