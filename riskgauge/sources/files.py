"""Filesystem operations that DataFrame readers and writers do not provide."""

import re
import uuid
from contextlib import closing

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def child(directory: str, *parts: str) -> str:
    """Join ``parts`` onto ``directory``, which may be a local path or a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, filesystem.listStatus(hadoop_path))
    )


def subfolders(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``directory``, matching a glob of one or more levels."""
    filesystem, _ = _resolve_hadoop_path(spark, directory)
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", str(directory))
    statuses = filesystem.globStatus(
        _resolve_hadoop_path(spark, child(escaped_dir, pattern))[1]
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in _extract_paths(spark, statuses)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting any existing file."""
    hadoop, (filesystem, target_path) = (
        spark._jvm.org.apache.hadoop.fs,
        _resolve_hadoop_path(spark, target),
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(_resolve_hadoop_path(spark, source)[1], target_path, options)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return qualify_uri(spark, path)


class TemporaryFolder:
    """A temporary directory with a random name.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.path = child(parent_dir, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, defaulting to the session's filesystem."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def get_worker_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a full URI to a PyArrow filesystem and path for Python workers, which lack a JVM."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_file_atomically(
    filesystem: fs.FileSystem, path: str, content: bytes | pa.Buffer
) -> None:
    """Atomically create or overwrite the file at ``path`` from a Python worker.

    Each attempt writes its own hidden temporary file and then renames it, so neither a killed task
    nor concurrent attempts of the same task can leave a truncated or interleaved file.
    """
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    # Join the paths in the JVM to fetch the whole listing in a single Py4J call.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path for path in joined_paths.split("\0") if path]
