"""Result tables that are fully overwritten on each run, stored as CSV with a header or Parquet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskgauge.columns import quoted, require_columns
from riskgauge.runtime import map_concurrently
from riskgauge.sources import exports, files, formats
from riskgauge.sources.versions import (
    is_complete,
    get_next_version,
    list_versions,
    write_version,
)


def overwrite_table(
    df: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table in ``folder`` and return a DataFrame that reads the new version.

    Readers see the previous version until the new one is committed.
    """
    spark = df.sparkSession
    version = get_next_version(spark, folder, label=file_format)
    write_version(formats.writer(df, file_format), version)
    return (
        formats.create_reader(spark, file_format).schema(df.schema).load(version.path)
    )


def overwrite_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently, each in a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession

    def overwrite(name: str) -> DataFrame:
        return overwrite_table(tables[name], files.child(folder, name), file_format)

    return dict(zip(tables, map_concurrently(spark, overwrite, tables)))


def has_saved_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully written table."""
    return _find_table(spark, path) is not None


def read_saved_table(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Sequence[str] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Read a saved or exported table, or a ``.csv`` or ``.parquet`` path, cast to ``schema``.

    Columns are matched by name. With ``keep_others``, columns not in the schema are appended with
    their stored types (strings for CSV).

    Raises FileNotFoundError if the table does not exist, and a ValueError listing any missing
    ``required`` columns (by default, every column in the schema). Raises
    ``exports.IncompleteExportError`` if an export was interrupted while replacing its files.
    """
    table_info = _find_table(spark, path)
    if table_info is None:
        raise FileNotFoundError(f"no complete table is saved at {path}")
    location, file_format = table_info
    schema_fields = {field.name: field for field in StructType.fromDDL(schema)}
    df = formats.create_reader(spark, file_format).load(location)
    require_columns(
        df, schema_fields if required is None else required, f"the table at {path}"
    )
    if file_format != "parquet":
        read_schema = StructType(
            [schema_fields.get(field.name, field) for field in df.schema]
        )
        df = (
            formats.create_reader(spark, file_format).schema(read_schema).load(location)
        )
    present_fields = (
        field for name, field in schema_fields.items() if name in df.columns
    )
    typed_cols = (
        df[quoted(field.name)].cast(field.dataType) for field in present_fields
    )
    extra_cols = (
        quoted(name) for name in df.columns if keep_others and name not in schema_fields
    )
    return df.select(*typed_cols, *extra_cols)


def _find_table(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """Return the location and format of the table's current files, or None if there are none."""
    versions = list_versions(spark, path)
    if versions:
        committed = (
            v for v in versions if v.label in formats.FORMATS and is_complete(spark, v)
        )
        return next(((v.path, v.label) for v in committed), None)
    if exports.is_export(spark, path):
        exports.require_complete_export(spark, path)
        return str(path), "csv"
    suffix = str(path).rstrip("/").rpartition(".")[2]
    if suffix in formats.FORMATS and files.exists(spark, path):
        return str(path), suffix
    return None
