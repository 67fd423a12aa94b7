import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskgauge.llm import queries
from riskgauge.llm.packing import PackingSettings, best_fit, pack_documents
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    tokenize_words,
)
from tests.support import collect_sorted_tuples

BITS = st.sampled_from([0, 1, 2, 4, 1 << 80])


def assert_valid_packing(rows, lengths, limits=PackingSettings()):
    """Assert that the rows are a valid packing of exactly `lengths`, and return bin utilization."""
    bins = defaultdict(list)
    chunks = defaultdict(list)
    for row in rows:
        bins[row.bin_id].append(row)
        chunks[row.doc_id].append((row.token_start, row.n_tokens))
    capacity = limits.capacity
    assert {doc_id: sorted(doc_chunks) for doc_id, doc_chunks in chunks.items()} == {
        doc_id: [
            (start, min(capacity, length - start))
            for start in range(0, max(length, 1), capacity)
        ]
        for doc_id, length in lengths.items()
    }
    assert all(row.n_tokens == 0 for row in bins.pop(None, []))
    for bin_rows in bins.values():
        offset = 0
        for row in sorted(bin_rows, key=lambda row: row.bin_offset):
            assert row.bin_offset == offset
            offset += row.n_tokens
        assert 0 < offset <= capacity
        for column, max_count in (("source", limits.max_per_source), ("cluster", 1)):
            counts = Counter(row[column] for row in bin_rows if row[column] is not None)
            assert max(counts.values(), default=0) <= max_count
    return sum(lengths.values()) / (capacity * len(bins))


def word_lengths(df):
    return {
        row.doc_id: (n := len(tokenize_words(row.text))) + (n > 0)
        for row in df.collect()
    }


@given(
    st.lists(st.tuples(st.integers(1, 12), BITS, BITS), max_size=40), st.integers(1, 3)
)
@settings(deadline=None)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items, max_per_source):
    bins = []
    for item, placement in zip(
        items, best_fit(items, PackingSettings(12, max_per_source)), strict=True
    ):
        size, source, cluster = item
        candidates = [
            (-sum(sizes), bin_id)
            for bin_id, (sizes, sources, clusters) in enumerate(
                zip(*bin_items) for bin_items in bins
            )
            if sum(sizes) + size <= 12
            and not (source and sources.count(source) >= max_per_source)
            and not (cluster and cluster in clusters)
        ]
        neg_offset, bin_id = min(candidates, default=(0, len(bins)))
        assert placement == (bin_id, -neg_offset)
        bins += [[]] * (not candidates)
        bins[bin_id].append(item)


def test_query_packs_all_tokens_with_high_utilization(spark, sample_dir):
    lengths = word_lengths(queries.read_corpus_table(spark, sample_dir, "documents"))
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, sample_dir).collect(), lengths
        )
        > 0.98
    )


def test_query_packs_near_duplicates_into_separate_bins_regardless_of_id(
    spark, tmp_path
):
    rng = random.Random(5)
    text = prose(rng, 200)
    near_duplicates = [
        text,
        text.replace("a", "A"),
        text.replace(" ", "  "),
        replace_random_words(rng, text, 1),
    ]
    texts = [
        *near_duplicates,
        replace_random_words(rng, text, 1),
        prose(rng, 100),
        prose(rng, 50),
        None,
    ]
    docs_df = documents(spark, texts, list("abcdefgh"), [0, 1, 2, 3, None, 3, None, 4])
    docs_df.union(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.packed_sequences(spark, str(tmp_path)).collect()
    packed.sort(key=lambda row: row.source)
    assert [row.n_tokens for row in packed] == [201] * 5 + [101, 51, 0]
    assert (
        len({row.bin_id for row in packed[:5]})
        == len({row.bin_id for row in packed[:7]})
        == 5
    )
    assert sorted(Counter(row.cluster for row in packed).values()) == [1, 1, 1, 5]


def test_skewed_source_and_cluster_spread_across_shards_regardless_of_partitioning(
    spark,
):
    rng = random.Random(6)
    items = [
        (
            n,
            rng.randint(0, 140),
            [None, "hot", f"s{n % 7}"][n % 3],
            n * (n % 5 > 1) or 1,
        )
        for n in range(1500)
    ]
    docs_df = spark.createDataFrame(
        items, "doc_id long, size int, site string, family long"
    )
    limits = PackingSettings(capacity=100, max_per_source=2, shard_pieces=200)
    packed_df, repartitioned_df = (
        pack_documents(df, F.col("size"), F.col("site"), F.col("family"), limits)
        for df in (docs_df, docs_df.repartition(5))
    )
    packed = packed_df.collect()
    assert (
        assert_valid_packing(packed, {n: size for n, size, _, _ in items}, limits) > 0.9
    )
    assert (
        max(Counter(row.bin_id >> 32 for row in packed if row.n_tokens).values()) < 260
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(repartitioned_df)


def test_pack_corpus_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "length", "cluster", "shard", "bin_id")
    assert_valid_packing(queries.pack_corpus(docs_df).collect(), word_lengths(docs_df))
    assert queries.pack_corpus(documents(spark, [])).count() == 0


def test_query_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    for name, docs_df in {
        "odd": make_edge_case_documents(spark, "key"),
        "empty": documents(spark, []),
    }.items():
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = queries.packed_sequences(spark, str(tmp_path / name)).collect()
        assert sum(row.n_tokens for row in packed) == sum(
            word_lengths(docs_df).values()
        )
