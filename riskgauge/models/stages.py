"""``pyspark.ml`` pipeline stages for feature scaling and risk classification.

A fitted pipeline contains everything needed for scoring, so once saved it can score new days
without the training data::

    pipeline_model = build_classifier_pipeline(MARKET_FEATURES).fit(train_df)
    save_pipeline(spark, pipeline_model, model_dir)
    load_pipeline(spark, model_dir).transform(new_df)
"""

from collections.abc import Sequence
from typing import Self

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import MARKET_FEATURES, quoted, require_columns
from riskgauge.models.scoring import predict
from riskgauge.models.store import POOLED_MODEL_NAME, fingerprint, model_from_trees
from riskgauge.models.training import fit_model
from riskgauge.models.trees import BoostingSettings, RiskModel
from riskgauge.operators.frames import MIN_STDDEV
from riskgauge.runtime import materialize
from riskgauge.sources import files, versions

_PIPELINE = "pipeline"


class _TableModel(Model, MLWritable, MLReadable):
    """Base class for fitted stages persisted as their params plus one Parquet table."""

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state as a DataFrame."""
        raise NotImplementedError

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Restore a stage from the output of :meth:`to_table`, without setting its params."""
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.to_table(self.sparkSession).write.parquet(
            files.child(path, "data")
        )


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _TableModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        stage = self.cls.from_table(
            self.sparkSession.read.parquet(files.child(path, "data"))
        )
        self.getAndSetParams(stage._resetUid(metadata["uid"]), metadata)
        return stage


class SymbolScaler(Estimator, HasInputCols, HasOutputCols):
    """Computes per-symbol and pooled means and population standard deviations of ``inputCols``.

    This makes instruments comparable across price levels. ``outputCols`` defaults to the input
    names suffixed with ``_scaled``. Nulls and NaNs are ignored; empty input raises a ValueError.
    """

    def __init__(
        self, inputCols: Sequence[str], outputCols: Sequence[str] | None = None
    ):
        super().__init__()
        outputs = outputCols or [f"{name}_scaled" for name in inputCols]
        self._set(inputCols=list(inputCols), outputCols=list(outputs))

    def _fit(self, dataset: DataFrame) -> "SymbolScalerModel":
        require_columns(dataset, ["symbol", *self.getInputCols()], "the training frame")
        values = [F.nanvl(quoted(name), F.lit(None)) for name in self.getInputCols()]
        stats_df = dataset.rollup("symbol").agg(
            (F.grouping("symbol") == 1).alias("is_pooled"),
            F.array(*map(F.avg, values)).alias("means"),
            F.array(*map(F.stddev_pop, values)).alias("deviations"),
        )
        return self._copyValues(SymbolScalerModel(materialize(stats_df, "scaler")))


class SymbolScalerModel(_TableModel, HasInputCols, HasOutputCols):
    """Standardizes features per symbol, dividing by 1 if the standard deviation is near zero.

    Unseen symbols fall back to the pooled statistics. ``statistics`` grows with the number of
    symbols, so it is joined as a DataFrame and broadcast only if Spark finds it small enough.
    """

    def __init__(self, statistics: DataFrame):
        super().__init__()
        self.statistics = statistics
        self._pooled = statistics.filter("is_pooled").first()
        if self._pooled is None:
            raise ValueError("there are no training rows")

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.statistics

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(table)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, ["symbol", *self.getInputCols()], "the frame")
        stats_df = self.statistics.select(
            "symbol", F.struct("means", "deviations").alias("_own")
        )
        scaled_cols = {}
        for i, (input_col, output_col) in enumerate(
            zip(self.getInputCols(), self.getOutputCols())
        ):
            mean, stddev = (
                F.coalesce(F.col("_own")[stat][i], F.lit(self._pooled[stat][i]))
                for stat in ("means", "deviations")
            )
            divisor = F.when(stddev >= MIN_STDDEV, stddev).otherwise(1.0)
            scaled_cols[output_col] = (F.col(quoted(input_col)) - mean) / divisor
        return (
            dataset.join(stats_df, "symbol", "left")
            .withColumns(scaled_cols)
            .drop("_own")
        )


class RiskClassifier(Estimator, HasInputCols):
    """Fits gradient-boosted trees that predict ``risk_label`` from ``inputCols``."""

    def __init__(
        self, inputCols: Sequence[str], settings: BoostingSettings = BoostingSettings()
    ):
        super().__init__()
        self._set(inputCols=list(inputCols))
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> "RiskClassifierModel":
        return RiskClassifierModel(
            fit_model(dataset, self.getInputCols(), self.settings)
        )


class RiskClassifierModel(_TableModel):
    """Adds ``prediction`` and the three class probabilities using the fitted ``trees``."""

    def __init__(self, trees: RiskModel):
        super().__init__()
        self.trees = trees

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.trees.to_arrow(POOLED_MODEL_NAME)).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(model_from_trees(table, POOLED_MODEL_NAME))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.trees)


def build_classifier_pipeline(
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> Pipeline:
    """Build a pipeline that scales ``features`` and fits a classifier on the scaled columns."""
    scaler = SymbolScaler(features)
    return Pipeline(stages=[scaler, RiskClassifier(scaler.getOutputCols(), settings)])


def fit_or_load_scaler(
    scaler: SymbolScaler, df: DataFrame, model_dir: str
) -> SymbolScalerModel:
    """Load the scaler saved in ``model_dir`` for this exact data, or fit and save a new one.

    Floating-point means vary slightly with summation order. A resumed fit must reuse the saved
    statistics to reproduce the exact scaled rows that its saved trees were trained on.
    """
    require_columns(df, ["symbol", *scaler.getInputCols()], "the training frame")
    spark = df.sparkSession
    input_df = df.select("symbol", *map(quoted, scaler.getInputCols()))
    label = (
        f"scaler-{fingerprint(input_df, scaler.getInputCols(), scaler.getOutputCols())}"
    )
    if (
        version := versions.get_latest_complete_version(spark, model_dir, label)
    ) is None:
        scaler_model = scaler.fit(df)
        version = versions.get_next_version(spark, model_dir, label)
        scaler_model.write().session(spark).save(version.path)
        versions.mark_complete(spark, version)
    return SymbolScalerModel.read().session(spark).load(version.path)


def save_pipeline(
    spark: SparkSession, pipeline_model: PipelineModel, model_dir: str
) -> None:
    """Save a new pipeline version. The previous one stays current until all stages are written."""
    version = versions.get_next_version(spark, model_dir, _PIPELINE)
    pipeline_model.write().session(spark).save(version.path)
    versions.mark_complete(spark, version)


def has_saved_pipeline(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the latest complete model in ``model_dir`` is a pipeline, not plain trees."""
    latest = versions.get_latest_complete_version(
        spark, model_dir, f"parquet|{_PIPELINE}"
    )
    return latest is not None and latest.label == _PIPELINE


def load_pipeline(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest complete pipeline version from ``model_dir``."""
    version = versions.get_latest_complete_version(spark, model_dir, _PIPELINE)
    if version is None:
        raise FileNotFoundError(f"no complete pipeline is saved at {model_dir}")
    return PipelineModel.read().session(spark).load(version.path)
