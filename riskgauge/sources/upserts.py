"""Upserts as plain Spark jobs: read the affected partitions, merge the changes and rewrite them.

Other partitions are neither read nor written, and a failed job leaves the table unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.operators.rows import SortOrder, max_row_per_key
from riskgauge.runtime import broadcast_if_small
from riskgauge.sources.partitioned import PartitionSpec, PartitionedTable


class KeyedTable(PartitionedTable):
    """A table with one row per ``key``. Rows sharing a key must match on the ``layout`` columns.

    For each key, the row with the highest ``precedence`` is kept, so upsert order does not matter.
    Without a precedence, the incoming row is kept. The ``summed`` columns are instead summed over
    all rows for the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        layout: PartitionSpec = PartitionSpec(),
        precedence: SortOrder = (),
        summed: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, layout)
        self._key = key
        self._order = [*precedence, "is_new"]
        self._summed = summed

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows. ``df`` is evaluated twice, so materialize it if it is expensive."""
        if not self.has_batch(batch_id):
            manifest, df = self._contents(), self._typed(df)
            partitions, _ = self._touched(manifest, df)
            existing_df = self._scan(manifest, partitions).withColumn(
                "is_new", F.lit(False)
            )
            combined_df = existing_df.union(df.withColumn("is_new", F.lit(True)))
            sum_exprs = {name: F.sum(name) for name in self._summed}
            merged_df = max_row_per_key(
                combined_df, self._key, self._order, **sum_exprs
            )
            self._write(manifest, partitions, merged_df, batch_id)


class SeriesTable(PartitionedTable):
    """A table of daily time series, partitioned by ``trade_date`` and ``symbol``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        layout: PartitionSpec | None = None,
    ):
        layout = layout or PartitionSpec.suiting(spark, "trade_date", "symbol")
        super().__init__(spark, folder, schema, layout)

    def replace_from(
        self, start_dates: DataFrame, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically delete each symbol's rows on or after its ``refresh_from`` and insert ``df``."""
        if not self.has_batch(batch_id):
            manifest = self._contents()
            partitions = self._touched_from(manifest, start_dates, "refresh_from")
            existing_df = self._scan(manifest, partitions).join(
                broadcast_if_small(start_dates), "symbol", "left"
            )
            retained_df = self._typed(
                existing_df.filter("refresh_from IS NULL OR trade_date < refresh_from")
            )
            self._write(
                manifest, partitions, retained_df.union(self._typed(df)), batch_id
            )

    def _gathered(self, df: DataFrame, layout: PartitionSpec) -> DataFrame:
        # Skip the shuffle for coarse layouts: one file per task and year keeps the file count low.
        is_coarse = layout.months >= 12 and layout.buckets == 1
        return df if is_coarse else super()._gathered(df, layout)
