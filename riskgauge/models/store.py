"""Save, load and reuse risk models, and resume training from checkpoints.

Long training runs write checkpoints alongside the final models in the model directory. A checkpoint
is valid only once fully written, and :func:`load_model` never loads one as a final model.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import quoted
from riskgauge.models.training import fit_models, prepare_training_rows
from riskgauge.models.trees import MODEL_SCHEMA, BoostingSettings, RiskModel
from riskgauge.sources import formats, versions
from riskgauge.sources.saved import has_saved_table, overwrite_table, read_saved_table
from riskgauge.sources.versions import Version

log = logging.getLogger(__name__)

# A loaded model is sent to every executor; this many trees of 31 leaves take about 50 MB.
MAX_TREES = 30_000
POOLED_MODEL_NAME = "pooled"
CHECKPOINT_INTERVAL = 25

_CHECKPOINT_LABEL = "unfinished"


class ModelSelection(NamedTuple):
    """A model and why it was chosen: forced, no_model, features_changed or cached."""

    model: RiskModel
    reason: str

    @property
    def trained(self) -> bool:
        """Whether the model was newly trained rather than loaded."""
        return self.reason != "cached"


def models_from_trees(trees_df: DataFrame) -> dict[str, RiskModel]:
    """Load all models from a table with one tree per row, keyed by model name."""
    table = trees_df.limit(MAX_TREES + 1).toArrow()
    if len(table) > MAX_TREES:
        raise ValueError(f"cannot load more than {MAX_TREES} trees at once")
    names = table["model_name"]
    return {
        name: RiskModel.from_arrow(table.filter(pc.equal(names, name)))
        for name in names.unique().to_pylist()
    }


def model_from_trees(trees_df: DataFrame, name: str) -> RiskModel:
    """Load the model called ``name`` from a table with one tree per row."""
    models = models_from_trees(trees_df.filter(F.col("model_name") == name))
    if name not in models:
        raise ValueError(f"there is no model called {name!r}")
    return models[name]


def save_model(spark: SparkSession, model: RiskModel, model_dir: str) -> None:
    """Overwrite the model in ``model_dir``, including its ordered feature names and settings."""
    overwrite_table(
        spark.createDataFrame(model.to_arrow(POOLED_MODEL_NAME)).coalesce(1), model_dir
    )


def load_model(spark: SparkSession, model_dir: str) -> RiskModel:
    """Load the latest fully written model from ``model_dir``."""
    return model_from_trees(
        read_saved_table(spark, model_dir, MODEL_SCHEMA), POOLED_MODEL_NAME
    )


def fit_or_load(
    frame: DataFrame,
    features: Sequence[str],
    model_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    retrain: bool = False,
) -> ModelSelection:
    """Reuse the saved model, unless retraining is forced or its ordered features differ."""
    spark = frame.sparkSession
    if retrain:
        reason = "forced"
    elif not has_saved_table(spark, model_dir):
        reason = "no_model"
    elif (saved_model := load_model(spark, model_dir)).features == tuple(features):
        return ModelSelection(saved_model, "cached")
    else:
        reason = "features_changed"
    (model,) = fit_resumably(frame, [F.lit(True)], features, model_dir, settings)
    save_model(spark, model, model_dir)
    return ModelSelection(model, reason)


def fit_resumably(
    frame: DataFrame,
    conditions: Sequence[Column],
    features: Sequence[str],
    model_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    rounds_per_save: int = CHECKPOINT_INTERVAL,
    saved_as: Sequence[str] | None = None,
) -> list[RiskModel]:
    """Run ``fit_models`` with checkpointing, so that rerunning an interrupted fit resumes it.

    A checkpoint is reused only if the training data, features and settings are unchanged.
    ``saved_as`` gives the feature names to store in checkpoints, if they differ from the frame's.
    """
    if settings.rounds <= rounds_per_save:
        return fit_models(frame, conditions, features, settings)
    spark = frame.sparkSession
    training_df = prepare_training_rows(frame, conditions, features)
    label = f"{_CHECKPOINT_LABEL}-{fingerprint(training_df, tuple(features), settings)}"
    latest = _find_latest_model_version(spark, model_dir)
    saved_models = (
        _read_models(spark, latest) if latest and latest.label == label else ()
    )

    def checkpoint_if_due(models: Sequence[RiskModel]) -> None:
        if _is_checkpoint_due(models, settings.rounds, rounds_per_save):
            renamed_models = (
                [model.renamed(saved_as) for model in models] if saved_as else models
            )
            _save_checkpoint(spark, renamed_models, model_dir, label)

    initial_models = [model.renamed(features) for model in saved_models]
    return fit_models(
        frame, conditions, features, settings, initial_models, checkpoint_if_due
    )


def resume_training(
    frame: DataFrame,
    features: Sequence[str],
    model_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    rounds_per_save: int = CHECKPOINT_INTERVAL,
    stop_at: int | None = None,
) -> RiskModel:
    """Resume boosting from the latest checkpoint or final model, up to ``settings.rounds`` total.

    Existing trees are unchanged. With ``stop_at``, training stops after that round and can be
    resumed later. Raises ValueError if the saved model has different features or too many rounds.
    """
    spark = frame.sparkSession
    if (latest := _find_latest_model_version(spark, model_dir)) is None:
        raise FileNotFoundError(f"no complete round is saved at {model_dir}")
    *_, initial_model = _read_models(spark, latest)
    if set(initial_model.features) != set(features):
        saved = ", ".join(initial_model.features)
        given = ", ".join(features)
        raise ValueError(
            f"the saved model has the features {saved}, but the frame's are {given}"
        )
    if initial_model.rounds > settings.rounds:
        raise ValueError(f"the saved model already has {initial_model.rounds} rounds")
    run_settings = replace(
        settings, rounds=min(settings.rounds, stop_at or settings.rounds)
    )

    def checkpoint_if_due(models: Sequence[RiskModel]) -> None:
        if _is_checkpoint_due(models, run_settings.rounds, rounds_per_save):
            _save_checkpoint(spark, models, model_dir, _CHECKPOINT_LABEL)

    (model,) = fit_models(
        frame, [F.lit(True)], features, run_settings, [initial_model], checkpoint_if_due
    )
    if model.rounds == settings.rounds:
        save_model(spark, model, model_dir)
    else:
        _save_checkpoint(spark, [model], model_dir, _CHECKPOINT_LABEL)
    return model


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Return a short hash of the settings and the DataFrame's values, independent of row order."""
    row_hash = F.xxhash64(*map(quoted, df.columns)).cast("decimal(38)")
    (checksum,) = df.agg(F.sum(row_hash)).first()
    return hashlib.sha256(repr((checksum, *settings)).encode()).hexdigest()[:16]


def _is_checkpoint_due(
    models: Sequence[RiskModel], last_round: int, rounds_per_save: int
) -> bool:
    return models[0].rounds % rounds_per_save == 0 and models[0].rounds < last_round


def _save_checkpoint(
    spark: SparkSession, models: Sequence[RiskModel], model_dir: str, label: str
) -> None:
    trees = pa.concat_tables(
        model.to_arrow(f"fit {i:02d}") for i, model in enumerate(models)
    )
    writer = formats.writer(spark.createDataFrame(trees).coalesce(1), "parquet")
    versions.write_version(writer, versions.get_next_version(spark, model_dir, label))


def _find_latest_model_version(spark: SparkSession, model_dir: str) -> Version | None:
    return versions.get_latest_complete_version(
        spark, model_dir, f"parquet|{_CHECKPOINT_LABEL}.*"
    )


def _read_models(spark: SparkSession, version: Version) -> list[RiskModel]:
    log.info("carrying on from %s", version.path)
    models = models_from_trees(spark.read.schema(MODEL_SCHEMA).parquet(version.path))
    return [models[name] for name in sorted(models)]
