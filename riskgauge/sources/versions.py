"""Versioned writes to a table folder, so that a failed job never corrupts existing data.

Each write goes to a new subfolder. Spark writes its success marker last, and subfolders without
the marker are ignored. Nothing is modified or deleted. A table supports only one writer at a time.
"""

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from riskgauge.sources import files

log = logging.getLogger(__name__)

SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-(.+)")
_SUCCESS_MARKER = "_SUCCESS"


class Version(NamedTuple):
    """A table version: its sequence number, writer-assigned label and folder path."""

    number: int
    label: str
    path: str


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions in a table folder, including incomplete ones, newest first."""
    matches = map(
        _VERSION_NAME_PATTERN.fullmatch, reversed(files.list_names(spark, folder))
    )
    return [Version(int(m[1]), m[2], files.child(folder, m[0])) for m in matches if m]


def is_complete(spark: SparkSession, version: Version) -> bool:
    """Return whether the version has a success marker."""
    return files.exists(spark, files.child(version.path, _SUCCESS_MARKER))


def get_latest_complete_version(
    spark: SparkSession, folder: str, label_pattern: str
) -> Version | None:
    """Return the latest complete version whose label matches the regex ``label_pattern``."""
    candidates = (
        v for v in list_versions(spark, folder) if re.fullmatch(label_pattern, v.label)
    )
    return next(
        (version for version in candidates if is_complete(spark, version)), None
    )


def get_next_version(spark: SparkSession, folder: str, label: str) -> Version:
    """Return the version to use for the next write to a table folder."""
    number = 1 + max(
        (version.number for version in list_versions(spark, folder)), default=0
    )
    return Version(number, label, files.child(folder, f"v{number:08d}-{label}"))


def write_version(writer: DataFrameWriter, version: Version) -> None:
    """Save ``writer``'s output to the version's subfolder, which must not exist yet."""
    writer.option(SUCCESS_MARKER_CONFIG_KEY, True).save(version.path)
    log.info("wrote %s", version.path)


def mark_complete(spark: SparkSession, version: Version) -> None:
    """Commit a multi-step write by creating its success marker."""
    files.write_text(spark, files.child(version.path, _SUCCESS_MARKER), "")
    log.info("wrote %s", version.path)
