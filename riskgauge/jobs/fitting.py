"""Jobs that fit a scaler and classifier, resume training, and score or explain a saved model."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY, MARKET_FEATURES, quoted
from riskgauge.jobs.market import read_features
from riskgauge.models import shapley, store
from riskgauge.models.scoring import predict
from riskgauge.models.stages import (
    RiskClassifierModel,
    SymbolScaler,
    fit_or_load_scaler,
    has_saved_pipeline,
    load_pipeline,
    save_pipeline,
    build_classifier_pipeline,
)
from riskgauge.models.trees import BoostingSettings
from riskgauge.operators.frames import lag_features
from riskgauge.runtime import materialize, temporary_table
from riskgauge.sources import files
from riskgauge.sources.saved import overwrite_table


def fit_scaled_model(
    df: DataFrame,
    cutoff: date,
    model_dir: str,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
    rounds_per_save: int = store.CHECKPOINT_INTERVAL,
) -> PipelineModel:
    """Fit and save a scaler and classifier pipeline on the rows before ``cutoff``.

    ``df`` should be materialized. A fit of more than ``rounds_per_save`` rounds checkpoints its
    scaler and trees. If it is interrupted, the previously saved pipeline stays in use, and
    repeating the call resumes from the checkpoint.
    """
    training_df = df.filter(df.trade_date < cutoff)
    if settings.rounds <= rounds_per_save:
        pipeline_model = build_classifier_pipeline(features, settings).fit(training_df)
    else:
        scaler = fit_or_load_scaler(SymbolScaler(features), training_df, model_dir)
        fit_args = scaler.getOutputCols(), model_dir, settings, rounds_per_save
        (trees,) = store.fit_resumably(
            scaler.transform(training_df), [F.lit(True)], *fit_args
        )
        pipeline_model = PipelineModel([scaler, RiskClassifierModel(trees)])
    save_pipeline(df.sparkSession, pipeline_model, model_dir)
    return pipeline_model


def score_with_scaled_model(df: DataFrame, model_dir: str) -> DataFrame:
    """Add scaled features and predictions to ``df`` using only the saved pipeline."""
    return load_pipeline(df.sparkSession, model_dir).transform(df)


def score_saved_features(
    spark: SparkSession, features_path: str, model_dir: str
) -> DataFrame:
    """Score a saved feature table with the saved pipeline, reading and lagging its input columns."""
    pipeline_model = load_pipeline(spark, model_dir)
    input_cols = pipeline_model.stages[0].getInputCols()
    return pipeline_model.transform(
        lag_features(read_features(spark, features_path, input_cols), input_cols)
    )


def fit_and_score_holdout(
    df: DataFrame,
    cutoff: date,
    model_dir: str,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save the pipeline on rows before ``cutoff``, then reload it to score the holdout."""
    materialized_df = materialize(df, "frame")
    fit_scaled_model(materialized_df, cutoff, model_dir, features, settings)
    return score_with_scaled_model(
        materialized_df.filter(materialized_df.trade_date >= cutoff), model_dir
    )


def resume_fit_and_score(
    df: DataFrame,
    model_dir: str,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Resume training the model in ``model_dir`` up to ``settings.rounds``, then score ``df``.

    ``df`` should be materialized. Checkpointed rounds are not refitted, and the final model is
    reloaded from storage for scoring.
    """
    store.resume_training(df, features, model_dir, settings)
    return predict(df, store.load_model(df.sparkSession, model_dir))


def explain_saved_model(
    spark: SparkSession, features_path: str, model_dir: str, results_dir: str
) -> DataFrame:
    """Compute Shapley attributions for a saved model's High-risk scores, with or without a scaler.

    The model determines which feature columns are read, and they may have arbitrary names. Saves
    ``attributions`` per day and feature, where ``feature_value`` is the value after any scaling, and
    ``feature_importance``, which is returned. Days with a missing lagged feature are dropped.
    """
    if has_saved_pipeline(spark, model_dir):
        scaler, classifier = load_pipeline(spark, model_dir).stages
        input_cols, model_cols, model = (
            scaler.getInputCols(),
            scaler.getOutputCols(),
            classifier.trees,
        )
    else:
        scaler, model = None, store.load_model(spark, model_dir)
        input_cols = model_cols = model.features
    features_df = lag_features(
        read_features(spark, features_path, input_cols), input_cols
    )
    features_df = scaler.transform(features_df) if scaler else features_df
    aliases = [f"feature_{index}" for index in range(len(model.features))]
    alias_to_name = {
        alias: input_cols[model_cols.index(name)]
        for alias, name in zip(aliases, model.features)
    }
    aliased_df = features_df.select(*DAY_KEY, *map(quoted, model.features)).toDF(
        *DAY_KEY, *aliases
    )

    def save_result(df: DataFrame, table_name: str) -> DataFrame:
        renamed_df = df.replace(alias_to_name, subset=["feature"])
        return overwrite_table(renamed_df, files.child(results_dir, table_name))

    with temporary_table(
        shapley.explain(aliased_df, model.renamed(aliases), aliases), "days"
    ) as explained_df:
        save_result(shapley.unpivot_attributions(explained_df, aliases), "attributions")
        return save_result(
            shapley.feature_importance(explained_df, aliases), "feature_importance"
        )
