"""Jobs that build sentiment and signal tables from news."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import (
    DAILY_SENTIMENT_COLUMNS,
    NEWS_SIGNALS,
    double_fields_ddl,
    require_columns,
)
from riskgauge.models import tone
from riskgauge.models.convolution import NetworkSettings
from riskgauge.models.subword_network import (
    FINE_TUNING,
    Subwords,
    fine_tune,
    load_network,
    save_network,
    train_network,
)
from riskgauge.models.tone import ToneModel, score_headlines
from riskgauge.models.word_effects import WORDS_PER_DAY, find_daily_sentiment_drivers
from riskgauge.operators import responses, search, sentiment
from riskgauge.operators.frames import join_news_days
from riskgauge.operators.headlines import dedup_headlines, filter_usable_headlines
from riskgauge.runtime import materialize, create_small_dataframe, temporary_table
from riskgauge.sources import files
from riskgauge.sources.landing import read_landing
from riskgauge.sources.saved import overwrite_table, overwrite_tables, read_saved_table
from riskgauge.streaming.news import SentimentHistory

# One in this many newly labelled headlines is held out to evaluate a fine-tuned network.
HOLDOUT_MODULUS = 5

_UPDATE_REPORT_SCHEMA = (
    "model_name string, headline_count bigint, accuracy double, logloss double,"
    " subword_count bigint, in_use boolean"
)


def ingest_responses(landed_responses: DataFrame, output_dir: str) -> DataFrame:
    """Parse landed responses once, writing failures and their reasons to ``failed_responses``."""
    parsed_df = materialize(responses.parse_responses(landed_responses), "responses")
    failed_df = responses.failed_responses(parsed_df)
    overwrite_table(failed_df, files.child(output_dir, "failed_responses"), "csv")
    return parsed_df


def build_daily_sentiment(
    spark: SparkSession, landing_dir: str, output_dir: str, model: ToneModel
) -> DataFrame:
    """Overwrite ``daily_sentiment`` from all JSON responses in ``landing_dir``, as a single batch.

    Also writes ``failed_responses`` and ``article_counts``. If the batch has no usable headlines,
    the saved sentiment is left unchanged and the result is empty.
    """
    landed_responses = read_landing(spark, landing_dir, "news_responses", "json")
    articles = responses.flatten_articles(
        ingest_responses(landed_responses, output_dir)
    )
    headlines = responses.deduplicate_articles(articles).select("headline", "news_date")
    daily_df = sentiment.daily_sentiment(score_headlines(headlines, model))
    if not filter_usable_headlines(articles).isEmpty():
        daily_df = overwrite_table(
            daily_df, files.child(output_dir, "daily_sentiment"), "csv"
        )
    fetched_count_df = articles.agg(
        F.lit("fetched").alias("stage"), F.count("*").alias("articles")
    )
    deduped_count_df = daily_df.agg(
        F.lit("deduplicated"), F.zeroifnull(F.sum("headline_count"))
    )
    overwrite_table(
        fetched_count_df.union(deduped_count_df),
        files.child(output_dir, "article_counts"),
        "csv",
    )
    return daily_df


def update_sentiment_signals(
    landing_dir: str,
    history_dir: str,
    model: ToneModel,
    queries: DataFrame,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge newly landed news runs into the history and overwrite ``sentiment_signals`` from it.

    Revising a day changes the momentum and intensity of later days, so the signals (one row per
    day) are always fully recomputed. Also writes ``signal_ranges`` and ``weighted_headlines``.
    """
    history = SentimentHistory(queries.sparkSession, history_dir, model, queries)
    history.catch_up(landing_dir, file_format, files_per_batch)
    signals = save_signals(
        sentiment.add_sentiment_signals(history.result().drop("run_count")), history_dir
    )
    weighted_count_df = history.runs.read().agg(
        F.zeroifnull(F.sum("weighted")).alias("weighted_count")
    )
    reports = {
        "signal_ranges": sentiment.signal_ranges(signals),
        "weighted_headlines": weighted_count_df,
    }
    overwrite_tables(reports, history_dir)
    return signals


def backfill_signals(
    articles: DataFrame, queries: DataFrame, model: ToneModel, output_dir: str
) -> DataFrame:
    """Overwrite ``sentiment_signals`` from the full history of an article archive."""
    titles = search.deduplicate_titles(search.search_articles(articles, queries))
    scored_df = score_headlines(
        titles.select("headline", "news_date", "category"), model
    )
    return save_signals(sentiment.sentiment_signals(scored_df), output_dir)


def save_signals(signals: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``sentiment_signals`` in ``output_dir`` and read it back."""
    return overwrite_table(signals, files.child(output_dir, "sentiment_signals"), "csv")


def read_signals(spark: SparkSession, signals_path: str) -> DataFrame:
    """Read the five news signals per date, or derive them from a saved daily sentiment table.

    The table's date column may be named ``news_date`` or ``date``.
    """
    schema = f"news_date date, date date, {double_fields_ddl(DAILY_SENTIMENT_COLUMNS + NEWS_SIGNALS)}"
    daily_df = read_saved_table(spark, signals_path, schema, required=())
    if "news_date" not in daily_df.columns:
        daily_df = daily_df.withColumnRenamed("date", "news_date")
    has_signals = set(NEWS_SIGNALS) <= set(daily_df.columns)
    required_columns = [
        "news_date",
        *(NEWS_SIGNALS if has_signals else DAILY_SENTIMENT_COLUMNS),
    ]
    require_columns(daily_df, required_columns, f"the table at {signals_path}")
    signals = (
        daily_df
        if has_signals
        else sentiment.add_sentiment_signals(
            daily_df.select(*required_columns).dropna()
        )
    )
    return signals.select("news_date", *NEWS_SIGNALS)


def train_tone_classifier(
    news_feed: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train and save a tone model on labels before ``cutoff``; score the remaining headlines."""
    deduped_df = dedup_headlines(news_feed, ["headline_id", "tone_label"])
    is_train = deduped_df.news_date < cutoff
    tone.save_tone_model(tone.fit_tone_model(deduped_df.filter(is_train)), model_dir)
    model = tone.load_tone_model(news_feed.sparkSession, model_dir)
    return tone.with_predicted_tone(
        score_headlines(deduped_df.filter(~is_train), model)
    )


def build_network_sentiment(
    news_feed: DataFrame,
    cutoff: date,
    model_dir: str,
    output_dir: str,
    tokenizer_path: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train and save a text network on the labels before ``cutoff``, and score all headlines.

    Scoring uses the network as reloaded from ``model_dir``. Overwrites ``headline_scores`` and
    ``daily_sentiment`` in ``output_dir``, and returns each scored headline joined to its saved
    daily aggregates.
    """
    spark = news_feed.sparkSession
    tokenizer = Subwords.from_file(tokenizer_path)
    with temporary_table(
        dedup_headlines(news_feed, ["headline_id", "tone_label"]), "texts"
    ) as deduped_df:
        network = train_network(
            deduped_df.filter(deduped_df.news_date < cutoff), tokenizer, settings
        )
        save_network(spark, network, model_dir)
        scored_df = score_headlines(deduped_df, load_network(spark, model_dir)).drop(
            "headline"
        )
        saved_scores = overwrite_table(
            scored_df, files.child(output_dir, "headline_scores")
        )
    daily_dir = files.child(output_dir, "daily_sentiment")
    daily_df = overwrite_table(
        sentiment.daily_sentiment(saved_scores), daily_dir, "csv"
    )
    return join_news_days(saved_scores, daily_df, on="news_date")


def fine_tune_network(
    news_feed: DataFrame,
    since: date,
    model_dir: str,
    settings: NetworkSettings = FINE_TUNING,
) -> DataFrame:
    """Fine-tune the saved network on labels on or after ``since``, and save it if it improves.

    A fifth of those headlines, selected by hash, is held out. The ``updated`` network replaces
    the ``current`` one only if its holdout log loss is lower, so never if the holdout is empty.
    Returns one row per network with its metrics and whether it is now ``in_use``.
    """
    spark = news_feed.sparkSession
    current_network = load_network(news_feed.sparkSession, model_dir)
    deduped_df = dedup_headlines(news_feed, ["headline_id", "tone_label"])
    recent_df = deduped_df.filter(
        (deduped_df.news_date >= since) & deduped_df.tone_label.isin(*tone.TONES)
    )
    is_holdout = F.pmod(F.xxhash64("headline"), F.lit(HOLDOUT_MODULUS)) == 0
    with temporary_table(recent_df, "labelled") as labelled_df:
        updated_network = fine_tune(
            current_network, labelled_df.filter(~is_holdout), settings
        )
        networks = {"current": current_network, "updated": updated_network}
        current_metrics, updated_metrics = sorted(
            tone.compare_tone_models(labelled_df.filter(is_holdout), networks).take(2)
        )
    is_better = (
        updated_metrics.headline_count > 0
        and updated_metrics.logloss < current_metrics.logloss
    )
    if is_better:
        save_network(spark, updated_network, model_dir)
    report_rows = [
        (*current_metrics, len(current_network.vocabulary), not is_better),
        (*updated_metrics, len(updated_network.vocabulary), is_better),
    ]
    return create_small_dataframe(spark, report_rows, _UPDATE_REPORT_SCHEMA)


def explain_daily_sentiment(
    news_feed: DataFrame,
    model_dir: str,
    output_dir: str,
    words_per_day: int = WORDS_PER_DAY,
) -> DataFrame:
    """Overwrite ``sentiment_drivers`` with each day's top word attributions for the saved network."""
    network = load_network(news_feed.sparkSession, model_dir)
    with temporary_table(dedup_headlines(news_feed), "texts") as deduped_df:
        drivers = find_daily_sentiment_drivers(deduped_df, network, words_per_day)
        return overwrite_table(drivers, files.child(output_dir, "sentiment_drivers"))
