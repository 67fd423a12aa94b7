"""Dashboard counts updated incrementally from the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from riskgauge.columns import CLASS_COUNT_COLUMNS
from riskgauge.jobs.history import RiskHistory
from riskgauge.operators.history import verdict_counts
from riskgauge.streaming.base import IncrementalJob

COUNT_SCHEMA = (
    f"trade_date date, {', '.join(f'{name} bigint' for name in CLASS_COUNT_COLUMNS)}"
)


class VerdictCountStream(IncrementalJob):
    """Maintains instrument counts per date and predicted class. A rerun recomputes its date."""

    source = "risk_log"

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.history = RiskHistory(spark, state_dir)
        self.counts = self._keyed("verdict_counts", COUNT_SCHEMA, ["trade_date"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.history.apply_log(batch, batch_id)
        affected_dates = batch.select("trade_date")
        self.counts.upsert(
            verdict_counts(self.history.records.lookup(affected_dates)), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()
