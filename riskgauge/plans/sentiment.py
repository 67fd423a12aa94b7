"""Queries that score headlines and aggregate the scores into daily signals."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskgauge.columns import DAILY_SENTIMENT_COLUMNS
from riskgauge.jobs import news
from riskgauge.models import tone
from riskgauge.models.network import NetworkModel
from riskgauge.models.subword_network import Subwords, save_network, train_network
from riskgauge.models.tone import ToneModel, VocabularyModel, score_headlines
from riskgauge.operators import sentiment
from riskgauge.plans.features import market_features
from riskgauge.plans.news import load_distinct_headlines
from riskgauge.runtime import materialize, create_scratch_dir
from riskgauge.sources.landing import deliveries, land, read_landing
from riskgauge.sources.saved import overwrite_table
from riskgauge.sources.tables import read_table
from riskgauge.streaming.news import DailySentimentStream, SentimentHistory


def supplied_tone_model(spark: SparkSession, data_dir: str) -> VocabularyModel:
    """Load the supplied tone model from the ``tone_vocab`` and ``tone_classes`` tables."""
    vocab_df, classes_df = (
        read_table(spark, data_dir, name) for name in ("tone_vocab", "tone_classes")
    )
    return VocabularyModel.from_tables(vocab_df, classes_df)


def headline_scores(
    spark: SparkSession, data_dir: str, model: ToneModel | None = None
) -> DataFrame:
    """Score each distinct headline as P(positive) - P(negative), using any three-class model."""
    headlines_df = load_distinct_headlines(spark, data_dir, "headline_id")
    return score_headlines(
        headlines_df, model or supplied_tone_model(spark, data_dir)
    ).select(
        "headline_id",
        "news_date",
        "token_count",
        "p_positive",
        "p_negative",
        "sentiment_score",
    )


def pretrained_headline_scores(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Run :func:`headline_scores` with the pretrained language model in ``model_dir``."""
    return headline_scores(spark, data_dir, NetworkModel.from_folder(spark, model_dir))


def geopolitical_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct headline's raw and weighted score, to trace signals to headlines."""
    scored_df = _load_scores_with_category(spark, data_dir, "headline_id")
    weighted_df = sentiment.apply_geopolitical_weight(
        scored_df.withColumn("raw_score", scored_df.sentiment_score)
    )
    return weighted_df.select(
        "headline_id", "news_date", "category", "raw_score", "sentiment_score"
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, standard deviation and count of the feed's sentiment scores."""
    headlines_df = load_distinct_headlines(spark, data_dir)
    return sentiment.daily_sentiment(
        score_headlines(headlines_df, supplied_tone_model(spark, data_dir))
    )


def sentiment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's five daily news signals, with geopolitical weighting applied."""
    return sentiment.sentiment_signals(_load_scores_with_category(spark, data_dir))


def save_sentiment_signals(spark: SparkSession, data_dir: str) -> str:
    """Write the news signals to a new scratch directory for downstream jobs and return its path."""
    output_dir = create_scratch_dir(spark, "signals")
    overwrite_table(sentiment_signals(spark, data_dir), output_dir)
    return output_dir


def signal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of each news signal to sanity-check a sentiment run."""
    return sentiment.signal_ranges(sentiment_signals(spark, data_dir))


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by day and query category to show the effect of weighting."""
    return sentiment.aggregate_sentiment_by_category(
        _load_scores_with_category(spark, data_dir)
    )


def tone_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted tones with human labels per query category, for error analysis."""
    return tone.compute_tone_agreement(
        _load_scores_with_category(spark, data_dir, "tone_label"), ["category"]
    )


def sentiment_outcome_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each news signal with each symbol's next-day volatility."""
    features_df = market_features(spark, data_dir)
    signals_df = sentiment_signals(spark, data_dir)
    return sentiment.correlate_signals_with_volatility(features_df, signals_df)


def daily_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses as JSON, run the daily sentiment job and return its CSV output."""
    landing_dir = create_scratch_dir(spark, "landing")
    output_dir = create_scratch_dir(spark, "sentiment")
    land(read_table(spark, data_dir, "news_responses"), landing_dir, "json")
    model = supplied_tone_model(spark, data_dir)
    return news.build_daily_sentiment(spark, landing_dir, output_dir, model)


def sentiment_history_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert daily sentiment from overlapping runs, keeping the latest run for each date."""
    model = supplied_tone_model(spark, data_dir)
    history = SentimentHistory(
        spark, create_scratch_dir(spark, "sentiment-history"), model
    )
    responses_df = read_table(spark, data_dir, "news_responses")
    for batch_id, batch_df in enumerate(
        deliveries(responses_df, "fetched_at", num_batches)
    ):
        history.apply(batch_df, batch_id)
    return history.result()


def sentiment_signals_job(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Process all runs in batches with the daily job and return the saved news signals."""
    landing_dir = create_scratch_dir(spark, "landing")
    history_dir = create_scratch_dir(spark, "signals")
    responses_df = read_table(spark, data_dir, "news_responses")
    for batch_df in deliveries(responses_df, "fetched_at", num_batches):
        land(batch_df, landing_dir)
    file_count = len(read_landing(spark, landing_dir, "news_responses").inputFiles())
    return news.update_sentiment_signals(
        landing_dir,
        history_dir,
        supplied_tone_model(spark, data_dir),
        read_table(spark, data_dir, "news_queries"),
        file_format="parquet",
        files_per_batch=math.ceil(file_count / num_batches),
    )


def archive_sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill news signals from the full article archive and return the saved result."""
    articles_df, queries_df = (
        read_table(spark, data_dir, name) for name in ("articles", "news_queries")
    )
    model = supplied_tone_model(spark, data_dir)
    return news.backfill_signals(
        articles_df, queries_df, model, create_scratch_dir(spark, "backfill")
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full headline feed as a stream and return the resulting daily sentiment."""
    model = supplied_tone_model(spark, data_dir)
    job = DailySentimentStream(
        spark, create_scratch_dir(spark, "sentiment-stream"), model
    )
    return job.replay(read_table(spark, data_dir, "headlines"), "landed_at")


def headline_tone_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Train a classifier on human labels before ``cutoff`` and score headlines from then on."""
    headlines_df = read_table(spark, data_dir, "headlines")
    scored_df = news.train_tone_classifier(
        headlines_df, cutoff, create_scratch_dir(spark, "tone-model")
    )
    return scored_df.select(
        "headline_id",
        "tone_label",
        "predicted_tone",
        *tone.TONE_PROBABILITIES,
        "sentiment_score"
    )


def network_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 1, 1),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Score each distinct headline and its day with a network trained on pre-``cutoff`` labels."""
    output_dirs = create_scratch_dir(spark, "network"), create_scratch_dir(
        spark, "sentiment"
    )
    headlines_df = read_table(spark, data_dir, "headlines")
    score_columns = ("token_count", *tone.TONE_PROBABILITIES, "sentiment_score")
    return news.build_network_sentiment(
        headlines_df, cutoff, *output_dirs, tokenizer_path
    ).select(
        "headline_id",
        "news_date",
        "tone_label",
        *score_columns,
        *DAILY_SENTIMENT_COLUMNS
    )


def network_update_job(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 1, 1),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Evaluate whether fine-tuning on later labels improves a network trained before ``since``."""
    model_dir = _train_and_save_network(spark, data_dir, since, tokenizer_path)
    return news.fine_tune_network(
        read_table(spark, data_dir, "headlines"), since, model_dir
    )


def sentiment_drivers(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 1, 1),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each day's top five positive and negative words by network sentiment attribution."""
    model_dir = _train_and_save_network(spark, data_dir, cutoff, tokenizer_path)
    headlines_df = read_table(spark, data_dir, "headlines")
    return news.explain_daily_sentiment(
        headlines_df, model_dir, create_scratch_dir(spark, "drivers")
    )


def tone_model_comparison(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 1, 1),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Compare the supplied, naive Bayes and network models on a holdout set from ``cutoff`` on."""
    headlines_df = load_distinct_headlines(spark, data_dir, "tone_label")
    labelled_df = materialize(
        headlines_df.filter(headlines_df.tone_label.isin(*tone.TONES)), "labelled"
    )
    training_df = labelled_df.filter(labelled_df.news_date < cutoff)
    models = {
        "supplied": supplied_tone_model(spark, data_dir),
        "naive_bayes": tone.fit_tone_model(training_df),
        "network": train_network(training_df, Subwords.from_file(tokenizer_path)),
    }
    return tone.compare_tone_models(
        labelled_df.filter(labelled_df.news_date >= cutoff), models
    )


def _train_and_save_network(
    spark: SparkSession, data_dir: str, cutoff: date, tokenizer_path: str | None
) -> str:
    """Train a network on labels before ``cutoff``, save it and return the new model directory."""
    headlines_df = load_distinct_headlines(spark, data_dir, "tone_label")
    model_dir = create_scratch_dir(spark, "network")
    model = train_network(
        headlines_df.filter(headlines_df.news_date < cutoff),
        Subwords.from_file(tokenizer_path),
    )
    save_network(spark, model, model_dir)
    return model_dir


def _load_scores_with_category(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    headlines_df = load_distinct_headlines(
        spark, data_dir, "sector_tag", *extra_columns
    )
    scored_df = score_headlines(headlines_df, supplied_tone_model(spark, data_dir))
    return sentiment.add_query_category(
        scored_df, read_table(spark, data_dir, "news_queries")
    )
