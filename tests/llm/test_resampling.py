import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskgauge.llm import queries
from riskgauge.llm.hashed_ngrams import ngram_checksums, split_terms
from riskgauge.llm.resampling import (
    ResamplingSettings,
    select_resampled_documents,
    resample,
)
from riskgauge.llm.selection import (
    BracketSettings,
    find_bracket,
    find_cutoff_row,
    with_global_rank,
)
from tests.llm.corpus import documents, lower, make_edge_case_documents, prose
from tests.support import physical_plan

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def hash_ngrams(text, ngram_size):
    words = extract_terms(text)
    ngrams = (
        " ".join(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    )
    return [zlib.crc32(ngram.encode()) for ngram in ngrams]


def reference_resample(rows, targets, percent=25):
    """Compute the expected result by materializing every n-gram feature and sorting all rows."""

    def hash_to_buckets(text):
        return [
            checksum % 10_000
            for ngram_size in (1, 2)
            for checksum in hash_ngrams(text, ngram_size)
        ]

    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_to_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_to_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        b: (target_counts[b] + 1) * source_total / ((n + 1) * target_total)
        for b, n in source_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results, eligible = [], []
    for doc_id, text in rows:
        buckets = hash_to_buckets(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += results[-1:] * (len(extract_terms(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, results))


def to_multiset(df):
    return Counter(map(tuple, df.select(*COLUMNS).collect()))


def collect_id_and_text(table):
    return table.select("doc_id", "text").collect()


@given(
    st.lists(
        st.none() | st.text("aZ9 ,\n_é😀") | st.text("ab", min_size=30), max_size=5
    )
)
def test_ngram_checksums_match_reference(texts):
    words = split_terms(pa.array(texts, pa.string()))
    for ngram_size, (checksums, offsets) in enumerate(ngram_checksums(words, 3), 1):
        actual = [
            checksums[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [hash_ngrams(text, ngram_size) for text in texts]


def test_query_matches_full_sort_reference(spark, sample_dir):
    rows = collect_id_and_text(
        queries.read_corpus_table(spark, sample_dir, "documents")
    )
    benchmark_df = queries.read_corpus_table(spark, sample_dir, "benchmark")
    targets = [row.text for row in benchmark_df.collect()]
    assert to_multiset(
        queries.benchmark_like_sample(spark, sample_dir)
    ) == reference_resample(rows, targets)


def test_texts_similar_to_target_are_sampled_more_often(spark):
    rng = random.Random(3)

    def make_finance_text():
        return " ".join(
            rng.choices("bond yield rate stock index price risk".split(), k=40)
        )

    texts = [make_finance_text() if n % 4 == 0 else prose(rng, 40) for n in range(400)]
    target_df = documents(spark, [make_finance_text() for _ in range(2000)])
    sampled = resample(documents(spark, texts), target_df).dropna().collect()
    assert len(sampled) == 100 and sum(row.doc_id % 4 == 0 for row in sampled) > 70


def test_bracket_widens_on_miss_and_covers_few_rows(spark, tmp_path):
    df = spark.range(50_000).select("id", (F.xxhash64("id") % 9_000).alias("score"))
    sorted_rows = df.orderBy(F.desc("score"), "id").collect()
    coarse_settings = BracketSettings(accuracy=20, margin=0.001, widening=8)
    attempts = []
    for target_rank in (1, 12_345, 50_000):
        bracket = find_bracket(df, 50_000, target_rank, coarse_settings)
        cutoff_row = find_cutoff_row(
            df, bracket, target_rank, ["id"], str(tmp_path / str(target_rank))
        )
        assert cutoff_row == sorted_rows[target_rank - 1]
        attempts.append(bracket.attempts)
    assert max(attempts) > 1
    low, high, *_ = find_bracket(df, 50_000, 12_345)
    assert sum(low <= row.score <= high for row in sorted_rows) < 300


def test_global_rank_is_contiguous_across_partitions(spark, tmp_path):
    df = spark.range(200_000).withColumn("score", F.col("id") % 3)
    ranked_df = with_global_rank(df, [F.desc("score"), "id"], "sorted", str(tmp_path))
    assert len(ranked_df.inputFiles()) > 1
    actual = ranked_df.toArrow().sort_by("rank")
    assert actual["rank"].to_pylist() == list(range(1, 200_001))
    assert actual["id"].to_pylist() == sorted(
        range(200_000), key=lambda n: (-(n % 3), n)
    )


def test_cutoff_handles_duplicate_rows_and_null_ids(spark):
    text = prose(random.Random(4), 30)
    for ids in ([5] * 10, [None] * 9 + [1]):
        df = documents(spark, [text] * 10, ids=ids)
        result_df = resample(df, df, ResamplingSettings(percent=35))
        assert to_multiset(result_df) == reference_resample(
            collect_id_and_text(df), [text] * 10, percent=35
        )


@pytest.mark.parametrize("percent", [25, 100])
def test_handles_edge_case_rows_and_empty_target(spark, percent):
    df = make_edge_case_documents(spark, "score", "rank", "weight", "row_no")
    result_df = resample(df, documents(spark, []), ResamplingSettings(percent=percent))
    assert to_multiset(result_df) == reference_resample(
        collect_id_and_text(df), [], percent
    )


def test_handles_empty_corpus(spark):
    assert not to_multiset(
        resample(documents(spark, []), make_edge_case_documents(spark))
    )
    assert select_resampled_documents(
        documents(spark, []), documents(spark, ["any text"])
    ).isEmpty()


def reference_sampled_rows(table, targets, percent):
    """Return the complete rows a full sort selects. Assumes rows sharing an id are identical."""
    rows = table.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    ranked = reference_resample(
        [(row.doc_id, row.text) for row in rows], targets, percent
    )
    return Counter(rows_by_id[doc_id] for doc_id, *_, rank in ranked.elements() if rank)


def test_sampling_preserves_columns_without_shuffle(spark):
    texts = [None, "", "too short", *(prose(random.Random(n), 30) for n in range(80))]
    conflicting_columns = (
        f"'taken' AS `{name}`" for name in ("score", "row", "weight", "a.b")
    )
    df = documents(spark, texts).selectExpr("*", *conflicting_columns)
    sampled_df = select_resampled_documents(df, documents(spark, texts[:9]))
    assert sampled_df.columns == df.columns and "Exchange" not in physical_plan(
        sampled_df
    )
    assert Counter(sampled_df.collect()) == reference_sampled_rows(df, texts[:9], 25)


@pytest.mark.parametrize("repeated", [5, None])
def test_duplicates_at_cutoff_do_not_exceed_sample_size(spark, repeated):
    text = prose(random.Random(4), 30)
    df = documents(spark, [text] * 20, ids=[repeated] * 14 + list(range(6, 12)))
    sampled = select_resampled_documents(
        df, df, ResamplingSettings(percent=50)
    ).collect()
    assert (
        Counter(sampled) == reference_sampled_rows(df, [text] * 20, 50)
        and len(sampled) == 10
    )
