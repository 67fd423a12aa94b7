"""Queries that ingest, search and clean news."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.jobs.news import ingest_responses
from riskgauge.operators import headlines, responses, search
from riskgauge.plans.bars import AS_OF_DATE
from riskgauge.runtime import create_scratch_dir
from riskgauge.sources.tables import read_table
from riskgauge.streaming.news import HeadlineStream


def news_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses to one row per article; failed responses are quarantined."""
    landed = read_table(spark, data_dir, "news_responses")
    return responses.flatten_articles(
        ingest_responses(landed, create_scratch_dir(spark, "news"))
    )


def news_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the article count or failure reason for each request."""
    return responses.audit_responses(_load_parsed_responses(spark, data_dir))


def news_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's articles before and after deduplication."""
    return responses.audit_runs(_load_parsed_responses(spark, data_dir))


def headline_search(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF_DATE,
    days_back: int = search.DAYS_BACK,
) -> DataFrame:
    """Return the recent English articles that match each configured query."""
    recent = search.filter_recent_articles(
        read_table(spark, data_dir, "articles"), as_of, days_back
    )
    return search.search_articles(recent, read_table(spark, data_dir, "news_queries"))


def latest_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest articles per query, as a single fetch would."""
    ranked = search.latest_per_query(headline_search(spark, data_dir))
    return ranked.select(
        "sector_tag", "recency_rank", "article_id", "published_at", "headline"
    )


def load_valid_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headlines that have a date and non-blank text, without deduplicating by text."""
    valid = headlines.filter_usable_headlines(read_table(spark, data_dir, "headlines"))
    projected = valid.select(
        "headline_id", "news_date", "headline", "source_name", "sector_tag"
    )
    return projected.distinct()


def load_distinct_headlines(
    spark: SparkSession, data_dir: str, *columns: str, **extra_aggs: Column
) -> DataFrame:
    """Load headlines deduplicated by text, with their dates and the given columns and aggregates."""
    return headlines.dedup_headlines(
        read_table(spark, data_dir, "headlines"), columns, **extra_aggs
    )


def dedup_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid headlines by text, keeping the tag with the lowest ``query_rank``."""
    source_cols = ("source_name", "sector_tag", "query_rank")
    copy_count = F.count_distinct("headline_id")
    deduped = load_distinct_headlines(
        spark, data_dir, "headline_id", *source_cols, copies=copy_count
    )
    return deduped.select(
        "headline_id", "news_date", "headline", *source_cols, "copies"
    )


def headlines_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deduplicated headlines, numbered in descending date order."""
    deduped = load_distinct_headlines(spark, data_dir, "headline_id", "sector_tag")
    numbered = headlines.with_feed_position(deduped)
    return numbered.select(
        "headline_id", "feed_position", "news_date", "headline", "sector_tag"
    )


def query_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headlines shared by each pair of queries to identify redundant requests."""
    return headlines.compute_query_overlap(read_table(spark, data_dir, "headlines"))


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct headlines per query, by month and overall, to size the scoring workload."""
    return headlines.estimate_distinct_headlines(
        read_table(spark, data_dir, "headlines")
    )


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses as a stream and return the resulting table of distinct headlines."""
    job = HeadlineStream(spark, create_scratch_dir(spark, "headline-stream"))
    return job.replay(read_table(spark, data_dir, "news_responses"), "fetched_at")


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(read_table(spark, data_dir, "news_responses"))
