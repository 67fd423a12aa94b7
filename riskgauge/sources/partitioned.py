"""Parquet tables partitioned by period and hash bucket, with partition-level updates.

Plain Parquet cannot overwrite partitions atomically: a failed job leaves a mix of old and new data.
Each write therefore puts the affected partitions in a new version folder, then commits a manifest
that maps every partition to its current folders. Reads are plain scans of those folders. A table
supports only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgauge.runtime import create_small_dataframe
from riskgauge.sources import files, formats, versions

# With at least this many cores, new tables get finer partitions to suit cluster-scale data.
CLUSTER_CORES = 64

_VERSION_LABEL = "partitions"
_MANIFEST_FILE = "_partitions.json"
_PARTITION_COLUMNS = ("period", "bucket")

Partition = tuple[int, int]


class PartitionSpec(NamedTuple):
    """Partitioning by ``months``-long periods of column ``day`` and ``buckets`` of ``hashed``.

    A table's partition spec is fixed by its first write.
    """

    day: str | None = None
    months: int = 1
    hashed: str | None = None
    buckets: int = 1

    @classmethod
    def suiting(
        cls, spark: SparkSession, date_col: str | None = None, hashed: str | None = None
    ):
        """Choose monthly periods and more buckets on a cluster, else yearly periods and fewer."""
        cores = spark.sparkContext.defaultParallelism
        buckets = max(1, cores // CLUSTER_CORES) if date_col else cores
        return cls(
            date_col,
            1 if cores >= CLUSTER_CORES else 12,
            hashed,
            buckets if hashed else 1,
        )

    def period(self, date_col: str | None = None) -> Column:
        """Return the first month of a date's period, counted from year 0, or -1 for a null date."""
        if not self.day:
            return F.lit(0)
        month = F.year(date_col or self.day) * 12 + F.month(date_col or self.day) - 1
        return F.coalesce(month - month % self.months, F.lit(-1))

    def bucket(self) -> Column:
        """Return the expression for a row's hash bucket."""
        hash_value = F.xxhash64(self.hashed) if self.hashed else F.lit(0)
        return F.pmod(hash_value, F.lit(self.buckets)).cast("int")


class TableManifest(NamedTuple):
    """A table's partition spec and the names of the version folders holding each partition."""

    layout: PartitionSpec
    folders: Mapping[Partition, Sequence[str]]


class PartitionedTable:
    """A versioned, partitioned Parquet table stored in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        layout: PartitionSpec = PartitionSpec(),
    ):
        self.spark, self.folder = spark, folder
        self._schema = StructType.fromDDL(schema)
        self._first_layout = layout

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest() is not None

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this batch has been committed. Each batch id is applied at most once."""
        return batch_id is not None and self._newest(f"-{batch_id}") is not None

    def read(self) -> DataFrame:
        """Read the full table."""
        manifest = self._contents()
        return self._scan(manifest, manifest.folders)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match a row of ``keys`` on all of its columns.

        The scan is pruned to the partitions that can contain the keys and filtered to their dates.
        """
        manifest = self._contents()
        partitions, dates = self._touched(manifest, keys)
        df = self._scan(manifest, partitions)
        if dates is None:
            return df.join(keys.distinct(), keys.columns, "left_semi")
        # The number of distinct dates is bounded. One SQL string passes them in a single JVM call.
        date_literals = ", ".join(f"DATE '{day}'" for day in dates)
        df = df.filter(f"{manifest.layout.day} IN ({date_literals or 'NULL'})")
        is_date_only = len(keys.columns) == 1
        return (
            df if is_date_only else df.join(keys.distinct(), keys.columns, "left_semi")
        )

    def onwards(self, start_dates: DataFrame, start_col: str) -> DataFrame:
        """Read the partitions that can hold each key's rows on or after its ``start_col`` date."""
        manifest = self._contents()
        return self._scan(
            manifest, self._touched_from(manifest, start_dates, start_col)
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without reading existing data."""
        if not self.has_batch(batch_id):
            self._write(self._contents(), (), df, batch_id)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. Overwriting a table with its own rows compacts its small files."""
        manifest = self._contents()
        self._write(manifest, manifest.folders, df, None)

    def replace(
        self, keys: DataFrame, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically delete the rows that :meth:`lookup` returns for ``keys`` and insert ``df``."""
        if not self.has_batch(batch_id):
            manifest = self._contents()
            partitions, _ = self._touched(manifest, keys)
            retained_df = self._scan(manifest, partitions).join(
                keys.distinct(), keys.columns, "left_anti"
            )
            self._write(
                manifest, partitions, retained_df.union(self._typed(df)), batch_id
            )

    def _newest(self, suffix: str = ".*") -> versions.Version | None:
        return versions.get_latest_complete_version(
            self.spark, self.folder, _VERSION_LABEL + suffix
        )

    def _contents(self) -> TableManifest:
        if (latest := self._newest()) is None:
            return TableManifest(self._first_layout, {})
        raw_manifest = json.loads(
            files.read_text(self.spark, files.child(latest.path, _MANIFEST_FILE))
        )
        folders = {
            (period, bucket): names
            for period, bucket, names in raw_manifest["partitions"]
        }
        return TableManifest(PartitionSpec(**raw_manifest["layout"]), folders)

    def _touched(
        self, manifest: TableManifest, keys: DataFrame
    ) -> tuple[list[Partition], list | None]:
        """Return the partitions that can contain ``keys``, and the key dates if pruning by date."""
        layout, partitions = manifest
        by_date = layout.day in keys.columns
        by_hash = layout.hashed in keys.columns and layout.buckets > 1
        if not partitions or not (by_date or by_hash):
            return list(partitions), None
        partition_exprs = layout.period() if by_date else F.lit(0), (
            layout.bucket() if by_hash else F.lit(0)
        )
        dates = F.collect_set(layout.day) if by_date else F.lit(None)
        partition_values, dates = keys.agg(
            F.collect_set(F.array(*partition_exprs)), dates
        ).first()
        key_partitions = set(map(tuple, partition_values))
        return [
            (p, b)
            for p, b in partitions
            if (p * by_date, b * by_hash) in key_partitions
        ], dates

    def _touched_from(
        self, manifest: TableManifest, start_dates: DataFrame, start_col: str
    ) -> list[Partition]:
        layout, partitions = manifest
        start_periods = start_dates.select(
            layout.bucket().alias("bucket"), layout.period(start_col).alias("p")
        )
        min_periods = (
            dict(start_periods.groupBy("bucket").min("p").collect())
            if partitions
            else {}
        )
        return [
            (p, bucket)
            for p, bucket in partitions
            if bucket in min_periods and p >= min_periods[bucket]
        ]

    def _scan(
        self, manifest: TableManifest, partitions: Collection[Partition]
    ) -> DataFrame:
        paths = [
            files.child(self.folder, name, f"period={period}", f"bucket={bucket}")
            for period, bucket in partitions
            for name in manifest.folders[period, bucket]
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self._schema.toDDL())
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(self._schema)

    def _gathered(self, df: DataFrame, layout: PartitionSpec) -> DataFrame:
        # Adaptive query execution writes a small partition as one file and splits a large one.
        return df.hint("rebalance", *_PARTITION_COLUMNS)

    def _write(
        self,
        manifest: TableManifest,
        replaced_partitions: Collection[Partition],
        df: DataFrame,
        batch_id: int | None,
    ) -> None:
        """Commit a version that drops ``replaced_partitions``, keeps the rest and adds ``df``."""
        spark, layout = self.spark, manifest.layout
        label = _VERSION_LABEL if batch_id is None else f"{_VERSION_LABEL}-{batch_id}"
        version = versions.get_next_version(spark, self.folder, label)
        partition_cols = dict(
            zip(_PARTITION_COLUMNS, (layout.period(), layout.bucket()))
        )
        output_df = self._typed(df).withColumns(partition_cols)
        if layout.day or layout.hashed:
            sort_cols = *partition_cols, layout.day or layout.hashed
            output_df = self._gathered(output_df, layout).sortWithinPartitions(
                *sort_cols
            )
        writer = formats.writer(output_df, "parquet").partitionBy(*partition_cols)
        writer.option(versions.SUCCESS_MARKER_CONFIG_KEY, False).save(version.path)

        folders = defaultdict(list)
        dropped = set(replaced_partitions)
        folders.update(
            (p, [*names]) for p, names in manifest.folders.items() if p not in dropped
        )
        for path in files.subfolders(spark, version.path, "period=*/bucket=*"):
            period, bucket = (
                int(segment.partition("=")[2]) for segment in path.split("/")
            )
            folders[period, bucket].append(version.path.rpartition("/")[2])
        new_manifest = {
            "layout": layout._asdict(),
            "partitions": [[*p, v] for p, v in folders.items()],
        }
        files.write_text(
            spark, files.child(version.path, _MANIFEST_FILE), json.dumps(new_manifest)
        )
        versions.mark_complete(spark, version)
