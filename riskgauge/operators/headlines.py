"""Filter, deduplicate, order and profile the collected headline feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import require_columns
from riskgauge.functions.scalars import timestamp_ntz_literal, has_text
from riskgauge.operators.rows import min_row_per_key
from riskgauge.runtime import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def is_usable() -> Column:
    """Return a condition for rows with a non-null ``news_date`` and a non-blank ``headline``."""
    return F.isnotnull("news_date") & has_text(F.col("headline"))


def latest_published_order() -> list[Column]:
    """Return ascending sort keys that put the latest ``published_at`` first and nulls last."""
    return [
        F.isnull("published_at"),
        timestamp_ntz_literal("1970-01-01") - F.col("published_at"),
    ]


def dedup_order() -> list[Column | str]:
    """Return the sort keys for deduplicating headlines; the row that sorts first is kept."""
    return ["query_rank", *latest_published_order(), "headline_id"]


def filter_usable_headlines(df: DataFrame) -> DataFrame:
    """Filter to rows with a date and a non-blank headline. Whitespace is not trimmed."""
    require_columns(df, ["headline", "news_date"], "the news table")
    return df.filter(is_usable())


def dedup_headlines(
    feed: DataFrame, columns: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Deduplicate usable rows by exact ``headline``, keeping ``news_date`` and ``columns``.

    The row with the lowest query rank is kept, with ties broken by latest publication and then by
    lowest id. ``aggregates`` are computed over all duplicates of each headline.
    """
    output_cols = ["headline", "news_date", *columns]
    required_cols = dict.fromkeys(
        [*output_cols, "query_rank", "published_at", "headline_id"]
    )
    candidates = filter_usable_headlines(feed).select(*required_cols)
    return min_row_per_key(
        candidates, ["headline"], dedup_order(), **aggregates
    ).select(*output_cols, *aggregates)


def with_feed_position(headlines: DataFrame) -> DataFrame:
    """Add ``feed_position``, a 1-based row number by date descending, then unique ``headline_id``.

    A global window would run in a single task. Instead, the feed is range-partitioned and sorted,
    so a skewed date can span several partitions, and each partition's row numbers are offset by the
    sizes of the preceding partitions. The partitions are materialized first because Spark would
    sample different range boundaries on recomputation.
    """
    sort_keys = (F.desc("news_date"), F.asc("headline_id"))
    partitioned = (
        headlines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    numbered = materialize(partitioned, "feed-order")
    # One row per Spark partition, regardless of the size of the feed.
    partition_stats = numbered.groupBy("part").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_position = F.sum("size").over(Window.orderBy("part"))
    offsets = partition_stats.select(
        "part", (last_position - partition_stats.last_serial).alias("shift")
    )
    position = (F.col("serial") + F.col("shift")).alias("feed_position")
    return numbered.join(F.broadcast(offsets), "part").select(
        *headlines.columns, position
    )


def compute_query_overlap(feed: DataFrame) -> DataFrame:
    """Count the distinct headlines shared by each ordered pair of overlapping queries.

    Headlines are pre-aggregated by the set of queries that returned them, so pairs are generated
    once per distinct query set rather than per headline or per row.
    """
    query_sets = (
        filter_usable_headlines(feed)
        .groupBy("headline")
        .agg(F.sort_array(F.collect_set("sector_tag")).alias("tags"))
        .groupBy("tags")
        .agg(F.count("*").alias("texts"))
    )
    pair_counts = (
        query_sets.withColumn("sector_tag", F.explode("tags"))
        .withColumn("other_tag", F.explode("tags"))
        .groupBy("sector_tag", "other_tag")
        .agg(F.sum("texts").alias("shared_count"))
    )
    # A query overlaps fully with itself, so its maximum pair count is its distinct headline count.
    own_count = F.max("shared_count").over(Window.partitionBy("sector_tag"))
    return (
        pair_counts.withColumn("own_count", own_count)
        .filter(pair_counts.sector_tag != pair_counts.other_tag)
        .withColumn("shared_share", F.col("shared_count") / F.col("own_count"))
    )


def estimate_distinct_headlines(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct headlines per query, by month and for the period ``all``.

    Only fixed-size HyperLogLog sketches are shuffled; the overall estimate merges the monthly ones.
    """
    monthly_sketches = (
        filter_usable_headlines(feed)
        .groupBy("sector_tag", F.trunc("news_date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("headline"), SKETCH_BITS).alias("sketch"),
        )
    )
    periods = F.array(
        F.lit("all"), monthly_sketches.month.cast("string").substr(1, len("yyyy-MM"))
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("sector_tag", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
