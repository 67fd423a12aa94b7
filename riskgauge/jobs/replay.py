"""Point-in-time backfill of missed daily runs, using only data landed by each run date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import ALL_FEATURES, DAY_KEY, NEWS_SIGNALS, PROBABILITY_COLUMNS
from riskgauge.jobs.history import RiskHistory
from riskgauge.models.scoring import predict
from riskgauge.models.tone import ToneModel, score_headlines
from riskgauge.models.trees import RiskModel
from riskgauge.operators import point_in_time, sentiment
from riskgauge.runtime import materialize, run_concurrently, create_temp_dir
from riskgauge.sources import files
from riskgauge.sources.saved import overwrite_table


def replay_runs(
    landed_bars: DataFrame,
    news_feed: DataFrame,
    queries: DataFrame,
    tone_model: ToneModel,
    risk_model: RiskModel,
    results_dir: str,
    first_run_date: date,
    last_run_date: date,
) -> DataFrame:
    """Return each instrument's prediction as of every ``run_date`` in the inclusive date range.

    The predictions are written to ``replayed_verdicts`` and upserted into the risk history, where
    a later run replaces an earlier run's record. History is processed once for all runs: each run
    only recomputes the feature rows and scores the headlines affected by its newly landed data.
    """
    spark = landed_bars.sparkSession
    scored_headlines = score_headlines(
        point_in_time.build_headline_versions(news_feed, first_run_date, last_run_date),
        tone_model,
    )
    weighted_headlines = sentiment.apply_geopolitical_weight(
        sentiment.add_query_category(scored_headlines, queries)
    )
    signals_by_run = sentiment.add_sentiment_signals(
        point_in_time.compute_sentiment_by_run(weighted_headlines, last_run_date),
        ["run_date"],
    )
    news_features = signals_by_run.select(
        "run_date", signals_by_run.news_date.alias("feature_date"), *NEWS_SIGNALS
    )
    with create_temp_dir(spark, "replay") as temp_dir:
        feature_versions, signals = run_concurrently(
            spark,
            lambda: point_in_time.build_feature_versions(
                landed_bars, first_run_date, last_run_date, temp_dir
            ),
            lambda: materialize(news_features, "signals", temp_dir),
        )
        latest_features = point_in_time.get_latest_frame_rows_by_run(
            feature_versions, first_run_date, last_run_date
        )
        features_df = latest_features.join(
            signals, ["run_date", "feature_date"], "left"
        )
        scored_df = predict(features_df.fillna(0.0, list(NEWS_SIGNALS)), risk_model)
        output_columns = (
            "run_date",
            *DAY_KEY,
            "risk_label",
            *ALL_FEATURES,
            "prediction",
            *PROBABILITY_COLUMNS,
        )
        predictions_dir = files.child(results_dir, "replayed_verdicts")
        predictions = overwrite_table(
            scored_df.select(*output_columns), predictions_dir
        )
    RiskHistory(spark, results_dir).record(
        predictions, F.col("run_date").cast("timestamp_ntz")
    )
    return predictions
