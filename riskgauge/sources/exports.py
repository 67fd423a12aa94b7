"""Export tables as directories of plain CSV files that any tool can read by path.

An export has two phases. Spark first writes to a hidden staging directory, where each task attempt
has its own file. The staged files are then renamed to the fixed names ``rows-0.csv``,
``rows-1.csv`` and so on. The ``_export.json`` manifest marks the export as incomplete during the
renames and lists the files and their sizes afterwards. An interruption therefore leaves either the
previous export intact or a directory that is marked incomplete until the export is rerun.
"""

import csv
import io
import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskgauge.runtime import map_concurrently
from riskgauge.sources import files, formats

ROWS_PER_FILE = 1_000_000
FIRST_FILE = "rows-0.csv"
RECORD = "_export.json"

_OWN_FILE = re.compile(r"rows-(0|[1-9][0-9]*)\.csv")
# A different extension hides staged files even from a recursive search for CSV files.
_STAGED_ENDING = "tmp"


class IncompleteExportError(OSError):
    """Raised when a directory's files do not match the manifest of a completed export."""


def export_csv(rows: DataFrame, export_dir: str) -> int:
    """Overwrite the export in ``export_dir`` with ``rows`` and return the row count.

    Every file has a header. Leftover files from a larger previous export are truncated to the
    header, so no stale rows remain. Raises ValueError if the directory has any other visible file.
    """
    spark = rows.sparkSession
    existing_files = _list_visible_files(spark, export_dir)
    if unexpected_files := [
        name for name in existing_files if not _OWN_FILE.fullmatch(name)
    ]:
        raise ValueError(
            f"{export_dir} holds files that are not from an export, such as {unexpected_files[0]}"
        )
    with files.TemporaryFolder(spark, export_dir, "_staging") as staging_dir:
        parts_dir = files.child(staging_dir, "rows")
        options = {"extension": _STAGED_ENDING, "maxRecordsPerFile": ROWS_PER_FILE}
        formats.writer(rows, "csv").options(**options).save(parts_dir)
        row_count = (
            formats.create_reader(spark, "csv")
            .schema(rows.schema)
            .load(parts_dir)
            .count()
        )

        parts = enumerate(_list_visible_files(spark, parts_dir))
        staged_paths = {
            f"rows-{index}.csv": files.child(parts_dir, name) for index, name in parts
        }
        for name in {FIRST_FILE, *existing_files} - set(staged_paths):
            staged_paths[name] = files.child(staging_dir, f"{name}.{_STAGED_ENDING}")
            files.write_text(
                spark, staged_paths[name], _format_csv_header(rows.columns)
            )

        def publish_file(name: str) -> tuple[str, int]:
            size = files.size(spark, staged_paths[name])
            files.replace(spark, staged_paths[name], files.child(export_dir, name))
            return name, size

        def write_manifest(state: str, **metadata) -> None:
            temp_path = files.child(staging_dir, state)
            files.write_text(spark, temp_path, json.dumps({"state": state, **metadata}))
            files.replace(spark, temp_path, files.child(export_dir, RECORD))

        write_manifest("incomplete")
        write_manifest(
            "complete",
            rows=row_count,
            files=dict(map_concurrently(spark, publish_file, staged_paths)),
        )
    return row_count


def is_export(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory contains a complete or partially published export."""
    marker_paths = (files.child(directory, name) for name in (RECORD, FIRST_FILE))
    return files.is_folder(spark, directory) and any(
        files.exists(spark, path) for path in marker_paths
    )


def require_complete_export(spark: SparkSession, export_dir: str) -> None:
    """Raise :class:`IncompleteExportError` unless the file names and sizes match the manifest."""
    manifest_path = files.child(export_dir, RECORD)
    manifest = (
        json.loads(files.read_text(spark, manifest_path))
        if files.exists(spark, manifest_path)
        else {}
    )
    names = _list_visible_files(spark, export_dir)
    sizes = map_concurrently(
        spark, lambda name: files.size(spark, files.child(export_dir, name)), names
    )
    if manifest.get("files") != dict(zip(names, sizes)):
        raise IncompleteExportError(
            f"the export at {export_dir} was stopped or altered; run it again"
        )


def _list_visible_files(spark: SparkSession, directory: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, directory)
        if not name.startswith((".", "_"))
    ]


def _format_csv_header(columns: Sequence[str]) -> str:
    csv.writer(buffer := io.StringIO(), lineterminator="\n").writerow(columns)
    return buffer.getvalue()
