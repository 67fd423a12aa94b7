"""Search an article archive with the configured news queries."""

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskgauge.functions.scalars import timestamp_ntz_literal
from riskgauge.operators.headlines import (
    latest_published_order,
    filter_usable_headlines,
)
from riskgauge.operators.rows import min_row_per_key
from riskgauge.runtime import materialize

LANGUAGE = "en"
DAYS_BACK = 7
PAGE_SIZE = 50

MAX_INLINE_QUERIES = 500
# An automaton built from this many query characters uses about 100 MB per task.
CHARACTERS_PER_AUTOMATON = 2_000_000
_QUERY_FIELDS = "sector_tag: string, query_rank: int, category: string, phrase: string"
_MATCH_COLUMNS = (
    "sector_tag",
    "article_id",
    "query_rank",
    "category",
    "published_at",
    "headline",
    "source_name",
)


def filter_recent_articles(
    articles: DataFrame, as_of: date, days_back: int = DAYS_BACK
) -> DataFrame:
    """Keep articles published from ``days_back`` days before ``as_of`` to the end of ``as_of``."""
    start = as_of - timedelta(days=days_back)
    end = as_of + timedelta(days=1)
    published = articles.published_at
    return articles.filter(
        (published >= timestamp_ntz_literal(start))
        & (published < timestamp_ntz_literal(end))
    )


def search_articles(
    articles: DataFrame,
    queries: DataFrame,
    max_inline_queries: int = MAX_INLINE_QUERIES,
) -> DataFrame:
    """Return one row per English article and query that matches its title or description.

    Matching is a case-insensitive literal substring search that runs in the scan stage, with no
    join or shuffle. Up to ``max_inline_queries`` queries are checked one by one. Larger sets use an
    Aho-Corasick automaton, whose time per text does not grow with the number of queries.
    """
    texts = articles.filter(
        (articles.lang == LANGUAGE) & F.isnotnull("published_at")
    ).select(
        "article_id",
        "published_at",
        F.col("title").alias("headline"),
        F.col("publisher.display_name").alias("source_name"),
        F.lower("title").alias("title_text"),
        F.lower("description").alias("description_text"),
    )
    phrases = queries.withColumn("phrase", F.lower("sector_tag"))
    query_rows = phrases.take(max_inline_queries + 1)
    if len(query_rows) <= max_inline_queries:
        return _match_inline(texts, query_rows).select(*_MATCH_COLUMNS)
    return _match_by_automata(texts, phrases).select(*_MATCH_COLUMNS)


def latest_per_query(matches: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each query's latest matches, ranked from 1. Spark applies the limit pre-shuffle."""
    recency_window = Window.partitionBy("sector_tag").orderBy(
        F.desc("published_at"), "article_id"
    )
    ranked_df = matches.withColumn("recency_rank", F.row_number().over(recency_window))
    return ranked_df.filter(ranked_df.recency_rank <= page_size)


def deduplicate_titles(matches: DataFrame) -> DataFrame:
    """Keep one usable match per exact title, dated by publication; lowest query rank wins."""
    usable_df = filter_usable_headlines(
        matches.withColumn("news_date", matches.published_at.cast("date"))
    )
    return min_row_per_key(
        usable_df, ["headline"], ["query_rank", *latest_published_order(), "article_id"]
    )


def _contains_phrase(phrase: Column) -> Column:
    return F.contains("title_text", phrase) | F.contains("description_text", phrase)


def _match_inline(texts: DataFrame, queries: list[Row]) -> DataFrame:
    queries_json = json.dumps([query.asDict() for query in queries])
    query_array = F.from_json(F.lit(queries_json), f"array<struct<{_QUERY_FIELDS}>>")
    return texts.select(
        "*",
        F.inline(
            F.filter(query_array, lambda query: _contains_phrase(query["phrase"]))
        ),
    )


def _match_by_automata(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Hash-partition the queries into as many automata as needed and run them sequentially."""
    queries_df = phrases.select(
        "sector_tag", "query_rank", "category", "phrase"
    ).dropna(subset="phrase")
    total_chars = queries_df.agg(F.sum(F.length("phrase") + 1)).first()[0] or 1
    num_automata = math.ceil(total_chars / CHARACTERS_PER_AUTOMATON)
    bucket = F.pmod(F.xxhash64("sector_tag", "query_rank"), F.lit(num_automata))
    match_dfs = (
        _match_with_single_automaton(texts, queries_df.filter(bucket == n).toArrow())
        for n in range(num_automata)
    )
    if num_automata == 1:
        return next(match_dfs)
    materialized_dfs = (
        materialize(df.select(*_MATCH_COLUMNS), "matches") for df in match_dfs
    )
    return reduce(DataFrame.union, materialized_dfs)


def _match_with_single_automaton(texts: DataFrame, queries: pa.Table) -> DataFrame:
    @F.arrow_udf(f"array<struct<{_QUERY_FIELDS}>>")
    def match_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from ahocorasick import Automaton

        indices_by_phrase = defaultdict(list)
        automaton = Automaton()
        for idx, phrase in enumerate(queries["phrase"].to_pylist()):
            indices_by_phrase[phrase].append(idx)
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()

        def find_query_indices(fields: list[str]) -> list[int]:
            matched = {
                phrase
                for text in fields
                if automaton
                for _, phrase in automaton.iter(text)
            }
            # The empty phrase matches every text but cannot be stored in an automaton.
            return (
                [idx for phrase in (*matched, "") for idx in indices_by_phrase[phrase]]
                if fields
                else []
            )

        query_structs = queries.to_struct_array().combine_chunks()
        for batch in batches:
            indices = pa.array(
                map(find_query_indices, batch.to_pylist()), pa.list_(pa.int32())
            )
            yield pa.ListArray.from_arrays(
                indices.offsets, query_structs.take(indices.values)
            )

    if not len(queries):
        return _match_inline(texts, [])
    fields = F.array_compact(F.array("title_text", "description_text"))
    return texts.select("*", F.inline(match_queries(fields)))
