"""Persisted risk history, with one record per instrument and day."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY
from riskgauge.functions.scalars import timestamp_ntz_literal
from riskgauge.operators.history import (
    entry_order,
    failed_entries,
    latest_entry_order,
    filter_valid_entries,
)
from riskgauge.runtime import run_concurrently
from riskgauge.sources import files
from riskgauge.sources.partitioned import PartitionSpec
from riskgauge.sources.tables import SCHEMAS
from riskgauge.sources.upserts import KeyedTable


class RiskHistory:
    """Manages the ``risk_history`` and ``failed_entries`` tables in a results directory.

    ``latest_verdicts`` holds a copy of each symbol's latest record, to avoid scanning the history.
    """

    def __init__(self, spark: SparkSession, results_dir: str):
        self.records = KeyedTable(
            spark,
            files.child(results_dir, "risk_history"),
            SCHEMAS["risk_log"],
            key=DAY_KEY,
            layout=PartitionSpec.suiting(spark, "trade_date", "symbol"),
            precedence=entry_order(),
        )
        self.latest = KeyedTable(
            spark,
            files.child(results_dir, "latest_verdicts"),
            SCHEMAS["risk_log"],
            key=["symbol"],
            precedence=latest_entry_order(),
        )
        self.failed = KeyedTable(
            spark,
            files.child(results_dir, "failed_entries"),
            f"{SCHEMAS['risk_log']}, reason string",
            key=["entry_id"],
            layout=PartitionSpec.suiting(spark, "trade_date"),
        )

    def apply_log(self, log_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert logged predictions, routing failed entries to ``failed_entries``.

        An entry only replaces a record from an earlier run, so out-of-order and duplicate entries
        are safe.
        """
        run_concurrently(
            self.records.spark,
            lambda: self.failed.upsert(failed_entries(log_df), batch_id),
            lambda: self._store(filter_valid_entries(log_df), batch_id),
        )

    def record(self, verdicts: DataFrame, run_at: Column | None = None) -> None:
        """Upsert a run's predictions over earlier runs' records. ``run_at`` defaults to now."""
        run_at = (
            timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))
            if run_at is None
            else run_at
        )
        null_entry_id = F.lit(None).cast("bigint")
        self._store(verdicts.withColumns({"entry_id": null_entry_id, "run_at": run_at}))

    def _store(self, entries: DataFrame, batch_id: int | None = None) -> None:
        run_concurrently(
            self.records.spark,
            lambda: self.records.upsert(entries, batch_id),
            lambda: self.latest.upsert(entries, batch_id),
        )
