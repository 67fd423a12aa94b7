"""Raw bar storage: one CSV file per instrument, named ``<percent-encoded symbol>.csv``.

Files are stored in the root directory or in its ``shard-*`` subdirectories. Listing a directory
is sequential, so sharding lets tasks discover the files of a large universe in parallel.
"""

import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.sources import files

NUM_SHARDS = 16

_SHARD_PREFIX = "shard-"
# Spark skips files whose names begin with "." or "_", so those names get this prefix.
_VISIBLE_PREFIX = "@"


def file_name(symbol: str) -> str:
    """Return the raw file name for a symbol."""
    name = f"{quote(symbol, safe='')}.csv"
    return _VISIBLE_PREFIX + name if name.startswith((".", "_")) else name


def write_bar_files(csv_df: DataFrame, raw_dir: str, shards: int = NUM_SHARDS) -> int:
    """Write each ``csv_text`` as its ``symbol``'s raw file and return the number of files.

    Files are hashed by name into ``shards`` subdirectories, or written to the root if it is 0.
    Always use the same shard count for a given directory. Executors write each file atomically, so
    after an interruption an instrument has either its previous file or the complete new one.
    """
    uri = files.ensure_folder(csv_df.sparkSession, raw_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), created_shards = files.get_worker_filesystem(uri), set()
        for batch in batches:
            for name, text in zip(
                map(file_name, batch["symbol"].to_pylist()), batch["csv_text"]
            ):
                shard = (
                    f"/{_SHARD_PREFIX}{zlib.crc32(name.encode()) % shards}"
                    if shards
                    else ""
                )
                if shard not in created_shards:
                    filesystem.create_dir(root + shard)
                    created_shards.add(shard)
                files.write_file_atomically(
                    filesystem, f"{root}{shard}/{name}", text.as_buffer()
                )
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = csv_df.select("symbol", "csv_text").mapInArrow(
        write_partition, "written bigint"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


class BarFolder:
    """Reader for the raw bar files present in a directory at construction time."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self._uri = files.qualify_uri(spark, raw_dir)
        self._shards = ["", *files.subfolders(spark, raw_dir, f"{_SHARD_PREFIX}*[0-9]")]
        shard_dirs = [files.child(raw_dir, shard) for shard in self._shards]
        # Read whole files, because each has its own header and parsing needs line numbers.
        self._scan = spark.read.text(shard_dirs, wholetext=True, pathGlobFilter="*.csv")

    def texts(self) -> DataFrame:
        """Return the ``symbol`` and ``csv_text`` of each non-empty file."""
        # Spark reports file names URI-encoded, which adds a second layer of percent-encoding.
        symbol = _symbol_from_filename(percent_decode(F.col("_metadata.file_name")))
        return self._scan.select(symbol, F.col("value").alias("csv_text"))

    def all_texts(self) -> DataFrame:
        """Like :meth:`texts`, but include zero-byte files with an empty ``csv_text``."""
        return self.texts().union(self.empty_files().withColumn("csv_text", F.lit("")))

    def empty_files(self) -> DataFrame:
        """List the ``symbol`` of each zero-byte file (which scans skip), one task per shard."""
        uri, shards = self._uri, self._shards

        def list_empty_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = files.get_worker_filesystem(uri)
            for shard_id in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                listing = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{shards[shard_id]}")
                )
                names = (file.base_name for file in listing if file.size == 0)
                yield pa.record_batch({"name": pa.array(names, pa.string())})

        shard_ids_df = self._scan.sparkSession.range(
            len(shards), numPartitions=len(shards)
        )
        names_df = shard_ids_df.mapInArrow(list_empty_files, "name string")
        return names_df.filter(names_df.name.rlike(r"(?s)^[^._].*[.]csv\z")).select(
            _symbol_from_filename(names_df.name)
        )


def copy_into_shards(
    spark: SparkSession, raw_dir: str, sharded_dir: str, shards: int = NUM_SHARDS
) -> int:
    """Copy raw files byte for byte into a sharded directory and return the number of files.

    Use this to migrate a flat directory that is too large to list. The source is not modified, and
    an interrupted copy can be rerun. Raises ValueError if the target has files in another layout.
    """
    marker = f"_{shards}-shards"
    existing_names = files.list_names(spark, sharded_dir)
    if not existing_names:
        files.write_text(spark, files.child(sharded_dir, marker), "")
    elif marker not in existing_names:
        raise ValueError(
            f"{sharded_dir} is neither empty nor a copy into {shards} shards"
        )
    return write_bar_files(BarFolder(spark, raw_dir).all_texts(), sharded_dir, shards)


def percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded string, preserving plus signs. Malformed input yields null."""
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _symbol_from_filename(filename: Column) -> Column:
    stem = F.regexp_replace(filename, f"^{_VISIBLE_PREFIX}(?=[._])|[.]csv$", "")
    return F.coalesce(percent_decode(stem), stem).alias("symbol")
