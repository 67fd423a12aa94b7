import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgauge.llm import batches, bounded, words
from riskgauge.llm.word_table import WordTokenCache
from tests.llm.corpus import documents, tokenize_words

TEXTS = st.lists(
    st.none() | st.text("aB é\n\t\x00\x85\U0001f600", max_size=40), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference_with_one_hash_per_distinct_word(texts):
    spans = words.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize_words(text)]
    assert spans.strings(np.arange(len(expected))).to_pylist() == expected
    assert spans.counts().tolist() == [len(tokenize_words(text)) for text in texts]
    hashes = spans.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_words_that_differ_only_in_order_or_length_have_different_hashes():
    a, b = "a" * 8, "b" * 8
    spans = words.split_words(
        pa.array([f"{a}{b} {b}{a} {a}{a}{b} {a}{b}{a} {a} {a}\x00"])
    )
    assert len(set(spans.hashes())) == 6


def test_slices_cover_all_rows_and_limit_empty_rows_per_slice():
    texts = pa.array(["x" * 5000, None, *[""] * 50, "y"])
    slices = list(batches.iter_slices(texts, 1024))
    assert [row for batch in slices for row in range(batch.start, batch.stop)] == list(
        range(53)
    )
    assert max(batch.stop - batch.start for batch in slices) <= 4


def test_word_token_cache_returns_same_ids_after_reset():
    def encode_as_code_points(strings):
        code_points, offsets = words.to_code_points(strings)
        return code_points, np.diff(offsets)

    cache = WordTokenCache(encode_as_code_points, max_words=3)
    for text in ["ab c ab", "", "c de f ab", "f ab ghi"]:
        spans = words.split_words(pa.array([text]))
        assert "".join(
            map(chr, cache.encode(spans, spans.hashes())[0])
        ) == text.replace(" ", "")


def test_samples_respect_limits_and_are_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"{n:010d}" for n in range(100)] + ["x" * 1000])
    samples = [
        bounded.collect_texts(bounded.sample_texts(df, df.select("doc_id"), 101), 205)
        for df in (docs_df, docs_df.repartition(7))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 20
    assert (
        bounded.sample_texts(
            docs_df.union(docs_df), docs_df.select("doc_id"), 30
        ).count()
        == 30
    )


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.createDataFrame(
        [(key, key) for key in range(1, 20)], "key long, count long"
    )
    assert bounded.collect_most_frequent(counts_df, 11).keys.tolist() == [
        16,
        17,
        18,
        19,
    ]
    assert bounded.collect_most_frequent(counts_df, 3).keys.tolist() == []
    assert bounded.collect_most_frequent(counts_df, 19).of(
        np.array([0, 7, 25])
    ).tolist() == [0, 7, 0]


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    df = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    result_df = batches.with_computed_columns(
        df, "text", lambda text_batches: ([t] for t in text_batches), "seen string"
    )
    assert result_df.select("seen").first().seen == "a\ufffd b"
    sample_df = bounded.sample_texts(df, df.select("doc_id"), 1)
    assert bounded.collect_texts(sample_df, 100).to_pylist() == ["a\ufffd b"]
