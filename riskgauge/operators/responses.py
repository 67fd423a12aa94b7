"""Parse raw JSON responses from a news search API into articles and request outcomes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.functions.scalars import explode_structs, parse_leading_date, record
from riskgauge.operators.headlines import is_usable, filter_usable_headlines
from riskgauge.operators.rows import min_row_per_key

PARSED_SCHEMA = (
    "response_id bigint, run_id bigint, sector_tag string, query_rank int,"
    " fetched_at timestamp_ntz, outcome string, message string,"
    " articles array<struct<news_date: date, headline: string, source_name: string>>"
)
FAILED_SCHEMA = "response_id bigint, run_id bigint, sector_tag string, outcome string, reason string"
# When articles share a headline, the first in this sort order is kept.
DEDUP_ORDER = ("query_rank", "response_id", "article_no")

_METADATA_COLUMNS = ("response_id", "run_id", "sector_tag", "query_rank", "fetched_at")
_BODY_SCHEMA = (
    "struct<status: string, message: string, articles: array<struct<"
    "publishedAt: string, title: string, source: struct<name: string>>>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each distinct response into its ``outcome``, error ``message`` and ``articles``.

    The outcome is ``failed`` if the body is not exactly one complete JSON object, ``ok`` if its
    status is ``ok``, and ``error`` otherwise. Only ``ok`` responses have articles. Malformed bodies
    never fail the job.
    """
    # Spark ignores anything after the first JSON value, so wrap the body in an array between two
    # sentinels. They contain the body's hash, so a body cannot forge one and close the array early.
    sentinel = F.concat(F.lit('{"status": "'), "digest", F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"bodies": ['), F.concat_ws(",", sentinel, "body", sentinel), F.lit("]}")
    )
    parsed_json = F.from_json(
        wrapped_json,
        f"bodies array<{_BODY_SCHEMA}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    has_start_sentinel, has_end_sentinel = (
        F.get("bodies", idx)["status"] == F.col("digest") for idx in (0, 2)
    )
    is_single_value = (
        F.isnull("unreadable")
        & (F.size("bodies") == 3)
        & has_start_sentinel
        & has_end_sentinel
    )
    parsed_df = (
        responses.dropDuplicates(["response_id"])
        .withColumn("digest", F.sha2("body", 256))
        # Use a generator so that Spark does not re-parse the JSON for each downstream filter.
        .select(*_METADATA_COLUMNS, "digest", explode_structs([parsed_json]))
        .withColumn("answer", F.when(is_single_value, F.col("bodies")[1]))
    )
    is_ok = F.col("answer.status").eqNullSafe("ok")
    outcome = F.when(is_ok, "ok").when(F.isnull("answer"), "failed").otherwise("error")
    articles = F.when(is_ok, F.transform("answer.articles", _parse_article))
    return parsed_df.select(
        *_METADATA_COLUMNS,
        outcome.alias("outcome"),
        F.when(~is_ok, F.col("answer.message")).alias("message"),
        F.coalesce(articles, F.array()).alias("articles"),
    )


def _parse_article(raw_article: Column) -> Column:
    return record(
        news_date=parse_leading_date(raw_article["publishedAt"]),
        headline=raw_article["title"],
        source_name=raw_article["source"]["name"],
    )


def flatten_articles(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per article, numbered within its response."""
    return _explode_articles(parsed_df, F.posexplode)


def failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses whose outcome is not ``ok``, with the failure reason."""
    parse_error = F.when(parsed_df.outcome == "failed", "body is not a JSON object")
    reason = F.coalesce(parse_error, "message", F.lit("no ok status"))
    return parsed_df.filter(parsed_df.outcome != "ok").select(
        "response_id", "run_id", "sector_tag", "outcome", reason.alias("reason")
    )


def deduplicate_articles(
    articles: DataFrame, within: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Keep one usable article per exact headline and ``within`` group; lowest query rank wins."""
    return min_row_per_key(
        filter_usable_headlines(articles),
        ["headline", *within],
        DEDUP_ORDER,
        **aggregates,
    )


def audit_responses(parsed_df: DataFrame) -> DataFrame:
    """Report the outcome, article count and error message of each response."""
    article_count = F.size("articles").alias("article_count")
    return parsed_df.select(
        "response_id", "run_id", "sector_tag", "outcome", article_count, "message"
    )


def audit_runs(parsed_df: DataFrame) -> DataFrame:
    """Count each run's articles before and after dropping unusable and duplicate headlines."""
    is_first_in_response = F.coalesce("article_no", F.lit(1)) == 1
    article_count = F.count("article_no")
    usable_count = F.count("text")
    distinct_count = F.count_distinct("text")
    return (
        _explode_articles(parsed_df, F.posexplode_outer)
        .withColumn("text", F.when(is_usable(), F.col("headline")))
        .groupBy("run_id")
        .agg(
            F.count_if(is_first_in_response).alias("response_count"),
            article_count.alias("article_count"),
            (article_count - usable_count).alias("unusable_count"),
            (usable_count - distinct_count).alias("duplicate_count"),
            distinct_count.alias("kept_count"),
        )
    )


def _explode_articles(
    parsed_df: DataFrame, explode_fn: Callable[[str], Column]
) -> DataFrame:
    exploded_df = parsed_df.select(
        *_METADATA_COLUMNS, explode_fn("articles").alias("place", "article")
    )
    article_no = (exploded_df.place + 1).alias("article_no")
    return exploded_df.select(
        "response_id", article_no, "run_id", "sector_tag", "query_rank", "article.*"
    )
