"""Jobs that train and evaluate the classifier: validation, model comparison and crisis studies."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgauge.columns import (
    ALL_FEATURES,
    DAY_KEY,
    MARKET_FEATURES,
    PROBABILITY_COLUMNS,
)
from riskgauge.functions.scalars import explode_structs, record
from riskgauge.jobs.daily import backtest_model
from riskgauge.jobs.market import read_features
from riskgauge.models import baselines, shapley
from riskgauge.models.scoring import (
    predict,
    predict_with_selected_model,
    predict_per_symbol,
    compute_staged_metrics,
)
from riskgauge.models.stages import (
    RiskClassifierModel,
    SymbolScaler,
    fit_or_load_scaler,
    save_pipeline,
)
from riskgauge.models.store import fit_resumably, save_model
from riskgauge.models.training import fit_model, fit_models, fit_symbol_models
from riskgauge.models.trees import BoostingSettings, RiskModel
from riskgauge.operators import evaluation, frames, labels
from riskgauge.operators.backtest import (
    CRASH_2020,
    CRASH_2020_EXTENDED,
    Period,
    period_lead_times,
)
from riskgauge.operators.bars import clean_bars_between
from riskgauge.operators.folds import Fold, collect_folds, with_fold
from riskgauge.operators.indicators import market_features
from riskgauge.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    temporary_table,
)
from riskgauge.sources import files
from riskgauge.sources.saved import overwrite_table, overwrite_tables


def predict_out_of_fold(
    df: DataFrame,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> tuple[DataFrame, list[Fold]]:
    """Return out-of-fold predictions for a materialized training frame, along with the folds."""
    folds = collect_folds(df)
    models = fit_models(df, [fold.training for fold in folds], features, settings)
    return _score_with_fold_models(df.filter(~folds[0].training), folds, models), folds


def compute_validation_curves(
    df: DataFrame,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compute validation loss and accuracy per fold and boosting round on a materialized frame.

    ``mean_logloss`` is the round's unweighted mean across folds. ``is_best`` flags the first round
    that minimizes it; if that is the final round, more rounds may still help.
    """
    folds = collect_folds(df)
    models = fit_models(df, [fold.training for fold in folds], features, settings)
    fold_metrics = (
        compute_staged_metrics(df.filter(fold.validation), {str(fold.fold): model})
        for fold, model in zip(folds, models)
    )
    fold_col = F.col("model_name").cast("int").alias("fold")
    curves = (
        reduce(DataFrame.union, fold_metrics).select(fold_col, "*").drop("model_name")
    )
    mean_logloss = F.avg("logloss").over(Window.partitionBy("boost_round"))
    # An unpartitioned window is fine here: there is only one row per fold and round.
    best_round = F.first("boost_round").over(
        Window.orderBy("mean_logloss", "boost_round")
    )
    return curves.withColumn("mean_logloss", mean_logloss).withColumn(
        "is_best", curves.boost_round == best_round
    )


def train_and_evaluate(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    results_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    feature_names: Sequence[str] = MARKET_FEATURES,
) -> DataFrame:
    """Validate walk-forward on a saved feature table, then fit, save and evaluate the final model.

    ``feature_names`` lists the model's features in order; any numeric columns of the table may be
    used. Rows with a null or NaN in any column after lagging are dropped. An interrupted run
    resumes from its checkpointed trees.

    Returns the saved ``predictions``: each day's in-sample prediction and, prefixed with ``cv_``,
    its out-of-fold prediction. Also writes ``thresholds``, ``fold_accuracy``,
    ``classification_report`` and ``confusion_matrix``. A feature whose name collides with an
    output column is renamed to ``feature_<name>``.
    """
    features_df = read_features(spark, features_path, feature_names)
    input_df, input_columns = frames.with_positional_features(
        features_df, feature_names
    )
    build_frame = (
        frames.training_frame
        if "risk_label" in input_df.columns
        else frames.frame_with_thresholds
    )
    with temporary_table(build_frame(input_df, input_columns), "frame") as df:
        reports = {}
        if "thresholds" in df.columns:
            reports["thresholds"] = df.filter(F.isnotnull("thresholds")).select(
                "thresholds.*"
            )
            df = df.filter(F.isnull("thresholds")).drop("thresholds")
        model, folds, scored_df = _validate_and_fit(
            df, input_columns, model_dir, settings, feature_names
        )
        scored_df = scored_df.toDF(
            *_get_display_names(
                scored_df.columns, dict(zip(input_columns, feature_names))
            )
        )
        _, predictions = run_concurrently(
            spark,
            lambda: save_model(spark, model.renamed(feature_names), model_dir),
            lambda: overwrite_table(scored_df, files.child(results_dir, "predictions")),
        )
        overwrite_tables(
            {**_build_evaluation_reports(predictions, folds), **reports}, results_dir
        )
    return predictions


def run_crisis_study(
    landed_bars: DataFrame,
    start: date,
    end: date,
    results_dir: str,
    crisis: Period = CRASH_2020_EXTENDED,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Label, scale, fit, evaluate, explain and backtest on the bars in ``[start, end)``.

    The period has no news data, so sentiment is a constant feature. Returns the ``regime_series``
    of close prices and in-sample predictions, which is saved along with the reports and the full
    ``predictions``. The fitted scaler and classifier are saved as one pipeline under ``model``.
    """
    feature_names = (*MARKET_FEATURES, frames.NEUTRAL_SENTIMENT_COLUMN)
    bars = clean_bars_between(landed_bars, start, end)
    features_df = frames.with_neutral_sentiment(market_features(bars))
    lagged_df = frames.training_frame(
        features_df, feature_names, keep=["close_price", "rv_21"]
    )
    model_dir = files.child(results_dir, "model")
    with temporary_table(lagged_df, "frame") as df:
        scaler = fit_or_load_scaler(
            SymbolScaler(feature_names, outputCols=feature_names), df, model_dir
        )
        scaled_df = scaler.transform(df)
        model, folds, scored_df = _validate_and_fit(
            scaled_df, feature_names, model_dir, settings
        )
        pipeline = PipelineModel([scaler, RiskClassifierModel(model)])
        save_pipeline(landed_bars.sparkSession, pipeline, model_dir)
        attributions = shapley.explain(scored_df, model, feature_names)
        predictions = overwrite_table(
            attributions, files.child(results_dir, "predictions")
        )
    series_columns = (
        "close_price",
        "risk_label",
        frames.NEUTRAL_SENTIMENT_COLUMN,
        "prediction",
        "p_high",
    )
    results = {
        "regime_series": predictions.select(*DAY_KEY, *series_columns),
        "label_shares": labels.label_distribution(predictions),
        "feature_importance": shapley.feature_importance(predictions, feature_names),
        "lead_times": period_lead_times(predictions, crisis),
        **_build_evaluation_reports(predictions, folds),
    }
    overwrite_tables(results, results_dir)
    return results["regime_series"]


def backtest_crisis_out_of_sample(
    df: DataFrame,
    results_dir: str,
    period: Period = CRASH_2020,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compute lead times for a crisis period using a model trained only on earlier dates."""
    with temporary_table(df, "frame") as materialized_df:
        train_df = materialized_df.filter(materialized_df.trade_date < period.start)
        model = fit_model(train_df, MARKET_FEATURES, settings)
        return backtest_model(materialized_df, model, results_dir, period)


def run_news_ablation(
    df: DataFrame, results_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Score the last fold with a ``market_`` and a ``full_`` model, both trained on earlier dates.

    Writes the accuracy and log loss of both models to ``ablation``.
    """
    feature_sets = {"market": MARKET_FEATURES, "full": ALL_FEATURES}
    train_df, validation_df = _split_at_last_fold(df)
    models = map_concurrently(
        df.sparkSession,
        lambda features: fit_model(train_df, features, settings),
        feature_sets.values(),
    )
    for name, model in zip(feature_sets, models):
        validation_df = predict(validation_df, model, prefix=f"{name}_")
    prediction_structs = (
        record(model_name=F.lit(name), **_get_prediction_columns(f"{name}_"))
        for name in feature_sets
    )
    report = evaluation.compare_models(
        validation_df.select("risk_label", explode_structs(prediction_structs))
    )
    overwrite_table(report, files.child(results_dir, "ablation"), "csv")
    return validation_df


def compare_with_baselines(
    df: DataFrame,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Evaluate the boosted model and MLlib baseline classifiers on the same held-out last fold.

    ``rounds`` and ``learning_rate`` report the boosted model's hyperparameters.
    """
    train_df, validation_df = _split_at_last_fold(df)
    predictions_by_model = {
        "boosted_trees": predict(validation_df, fit_model(train_df, features, settings))
    }
    for name, classifier in baselines.build_baseline_classifiers(settings).items():
        predictions_by_model[name] = baselines.fit_and_predict(
            classifier, train_df, validation_df, features
        )
    tagged_dfs = (
        scored_df.withColumn("model_name", F.lit(name))
        for name, scored_df in predictions_by_model.items()
    )
    report = evaluation.compare_models(reduce(DataFrame.unionByName, tagged_dfs))
    is_boosted = report.model_name == "boosted_trees"
    hyperparams = {"rounds": settings.rounds, "learning_rate": settings.learning_rate}
    return report.withColumns(
        {name: F.when(is_boosted, value) for name, value in hyperparams.items()}
    )


def fit_and_explain(
    df: DataFrame,
    model_dir: str,
    results_dir: str,
    features: Sequence[str] = MARKET_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save a model, and write its per-row ``attributions`` and ``feature_importance``."""
    spark = df.sparkSession
    with temporary_table(df, "frame") as materialized_df:
        model = fit_model(materialized_df, features, settings)
        attributions = shapley.explain(materialized_df, model, features)
        _, saved_attributions = run_concurrently(
            spark,
            lambda: save_model(spark, model, model_dir),
            lambda: overwrite_table(
                attributions, files.child(results_dir, "attributions")
            ),
        )
    importance = shapley.feature_importance(saved_attributions, features)
    overwrite_table(importance, files.child(results_dir, "feature_importance"), "csv")
    return saved_attributions


def fit_per_symbol(
    df: DataFrame, model_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit and save one model per symbol, and score each symbol's rows with its saved model."""
    df = materialize(df, "frame")
    trees = overwrite_table(fit_symbol_models(df, MARKET_FEATURES, settings), model_dir)
    return predict_per_symbol(df, trees)


def _split_at_last_fold(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and return the training and validation sets of its last fold."""
    materialized_df = materialize(df, "frame")
    last_fold = collect_folds(materialized_df)[-1]
    return materialized_df.filter(last_fold.training), materialized_df.filter(
        last_fold.validation
    )


def _score_with_fold_models(
    df: DataFrame, folds: Sequence[Fold], models: Sequence[RiskModel], prefix: str = ""
) -> DataFrame:
    models_by_fold = {fold.fold: model for fold, model in zip(folds, models)}
    return predict_with_selected_model(
        with_fold(df, folds), F.col("fold"), models_by_fold, prefix
    )


def _validate_and_fit(
    df: DataFrame,
    features: Sequence[str],
    model_dir: str,
    settings: BoostingSettings,
    saved_as: Sequence[str] | None = None,
) -> tuple[RiskModel, list[Fold], DataFrame]:
    """Return the final model, the folds, and ``df`` with out-of-fold and in-sample predictions."""
    folds = collect_folds(df)
    train_filters = [*(fold.training for fold in folds), F.lit(True)]
    *fold_models, final_model = fit_resumably(
        df, train_filters, features, model_dir, settings, saved_as=saved_as
    )
    return (
        final_model,
        folds,
        predict(_score_with_fold_models(df, folds, fold_models, "cv_"), final_model),
    )


def _get_display_names(columns: Sequence[str], aliases: Mapping[str, str]) -> list[str]:
    """Apply ``aliases`` to the column names, prefixing each with ``feature_`` until it is unique."""
    used_names = {name.lower() for name in columns if name not in aliases}
    display_names = {}
    for column, name in aliases.items():
        while name.lower() in used_names:
            name = f"feature_{name}"
        used_names.add(name.lower())
        display_names[column] = name
    return [display_names.get(column, column) for column in columns]


def _build_evaluation_reports(
    predictions: DataFrame, folds: Sequence[Fold]
) -> dict[str, DataFrame]:
    out_of_fold_df = predictions.withColumns(_get_prediction_columns("cv_"))
    confusion_matrix = evaluation.confusion_matrix(predictions)
    return {
        "fold_accuracy": evaluation.summarize_validation(out_of_fold_df, folds),
        "classification_report": evaluation.classification_report(confusion_matrix),
        "confusion_matrix": confusion_matrix,
    }


def _get_prediction_columns(prefix: str) -> dict[str, Column]:
    """Return the prediction columns with the given ``prefix``, keyed by their unprefixed names."""
    return {name: F.col(prefix + name) for name in ("prediction", *PROBABILITY_COLUMNS)}
