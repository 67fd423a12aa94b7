"""Session-level helpers: shared scratch space, bounded collects and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from riskgauge.sources import files, formats

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# With a key and one or two date columns, this many rows use about 100 MB of executor memory.
MAX_BROADCAST_ROWS = 1_000_000
# Spark's file open cost is 4 MB, while ten years of daily rows for one instrument are up to 0.5 MB.
SMALL_SPLITS_PER_TASK = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's configured directory that is accessible from every cluster node.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskgauge-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return create_temp_dir(spark, prefix).path


def create_temp_dir(spark: SparkSession, prefix: str) -> files.TemporaryFolder:
    """Like :func:`create_scratch_dir`, but as a context manager that cleans up on exit."""
    return files.TemporaryFolder(spark, get_shared_dir(spark), prefix)


def materialize(
    rows: DataFrame, name: str, scratch_dir: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so several actions can reuse the result.

    Unlike a cache, the Parquet table survives executor loss and supports pruning on read. It is
    deleted with ``scratch_dir`` or, if none is given, when the application exits.
    """
    spark = rows.sparkSession
    path = files.child(scratch_dir or create_scratch_dir(spark, name), name)
    formats.writer(rows, "parquet").save(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(
    rows: DataFrame, partition_col: str, name: str, scratch_dir: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``partition_col`` for partition pruning."""
    spark = rows.sparkSession
    path = files.child(scratch_dir or create_scratch_dir(spark, name), name)
    formats.writer(rows, "parquet").partitionBy(partition_col).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_and_read(rows: DataFrame, name: str, scratch_dir: str) -> DataFrame:
    """Append ``rows`` to the table ``name`` in ``scratch_dir`` and return the full table."""
    path = files.child(scratch_dir, name)
    formats.writer(rows, "parquet").mode("append").save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but as a context manager that deletes the table on exit."""
    with create_temp_dir(rows.sparkSession, name) as temp_dir:
        yield materialize(rows, name, temp_dir)


def coalesce_small_splits(scan_df: DataFrame) -> DataFrame:
    """Coalesce a scan of small per-instrument files, keeping enough partitions for all cores.

    The input splits are mostly empty, and writing them as is would produce one tiny file each.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.coalesce(
        max(num_cores, scan_df.rdd.getNumPartitions() // SMALL_SPLITS_PER_TASK)
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small, to avoid a shuffle."""
    return rows.hint("broadcast") if is_broadcastable(rows) else rows


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a configuration or model table, raising ValueError if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"{description} has more than {limit} rows")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows)] or [[] for _ in struct_type]
    return spark.createDataFrame(pa.table(columns, struct_type.names), struct_type)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
