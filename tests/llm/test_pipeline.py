import random

import pytest

import corpus_pipeline
from riskgauge.llm import queries
from riskgauge.llm.quality_classifier import fit_classifier
from riskgauge.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_documents,
    tokenize_words,
)
from tests.support import collect_sorted_tuples

FOOTER = "Follow us for more stories like this one."


@pytest.fixture(scope="module")
def clean(spark, sample_dir):
    """Thirty dissimilar, high-quality documents, each on a single line."""
    texts_df, labels_df = queries.read_labelled_corpus(spark, sample_dir)
    high_quality_df = texts_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND n_chars BETWEEN 1500 AND 4000"
    )
    selected = []
    for _, text in collect_sorted_tuples(high_quality_df, "doc_id", "text"):
        words = tokenize_words(text)
        if all(len({*words} & {*other}) < len({*words}) / 2 for other in selected):
            selected.append(words)
    return [" ".join(words) for words in selected[:30]]


def run_stages(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (docs_df := materialize(stage(spark, docs_df, data_dir), name))


def test_each_stage_produces_expected_output(spark, sample_dir, clean):
    duplicates = [clean[0], replace_random_words(random.Random(20), clean[1], 2)]
    # Two synthetic documents that the quality rules should reject.
    low_quality = ["short", clean[2].replace(" ", "$$$ ")]
    texts = [f"{text}\n{FOOTER}" for text in clean + duplicates] + low_quality
    docs_df = documents(spark, texts + texts[5:6] * 2, ids=[*range(34), 5, None])
    docs_df = docs_df.selectExpr("*", "0 AS kept", "0 AS count", "0 AS component_id")
    filtered_df, classified_df, stripped_df, deduped_df, packed_df = run_stages(
        spark, docs_df, sample_dir
    )

    assert all(
        tuple(df.columns) == corpus_pipeline.COLUMNS
        for df in (filtered_df, stripped_df, deduped_df)
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == sorted(
        (n,) for n in [*range(32), 5]
    )
    assert collect_sorted_tuples(classified_df) == collect_sorted_tuples(filtered_df)
    assert stripped_df.count() == 33
    expected = [(n, text, len(text)) for n, text in enumerate(clean)]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_chars") == expected
    assert collect_sorted_tuples(packed_df, "doc_id", "n_tokens") == [
        (n, t.count(" ") + 2) for n, t, _ in expected
    ]


def test_classifier_stage_alone_drops_corrupted_documents(spark, sample_dir, clean):
    # Deliberately corrupted copies of high-quality documents.
    corrupted = [clean[0].replace(" ", "### "), clean[1].upper().replace(" ", "!! ")]
    docs_df = documents(spark, clean + corrupted)
    filtered_df = corpus_pipeline.drop_by_classifier(spark, docs_df, sample_dir)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(n,) for n in range(30)]


@pytest.fixture(scope="module")
def odd(spark):
    return materialize(make_edge_case_documents(spark, "kept", "page", "row"), "odd")


def edge_case_rows(ids):
    return [(n, EDGE_CASE_TEXTS[n]) for n in sorted(ids)]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        # Every text except the very long one is under ten words or repetitive.
        ("quality_rules", [10]),
        # No line is frequent, so even null texts and the duplicate row pass through unchanged.
        ("line_dedup", [*range(11), 3]),
        # Texts without words are not duplicates, but one differing only in case and whitespace is.
        ("jaccard_join", set(range(11)) - {5}),
    ],
)
def test_stage_retains_only_expected_edge_case_rows_unchanged(
    spark, sample_dir, odd, name, kept
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd, sample_dir)
    assert tuple(result_df.columns) == corpus_pipeline.COLUMNS
    assert collect_sorted_tuples(result_df, "doc_id", "text") == edge_case_rows(kept)


def test_classifier_stage_matches_classify_documents_on_edge_case_rows(
    spark, sample_dir, odd
):
    classifier = fit_classifier(*queries.read_labelled_corpus(spark, sample_dir))
    predictions = queries.classify_documents(
        odd.dropna(subset="doc_id"), classifier
    ).collect()
    expected_ids = [row.doc_id for row in predictions if row.kept]
    assert len(predictions) == 12 and expected_ids
    result_df = corpus_pipeline.drop_by_classifier(spark, odd, sample_dir)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == edge_case_rows(
        expected_ids
    )


def test_packing_stage_packs_all_tokens_of_edge_case_rows(spark, sample_dir, odd):
    packed_df = materialize(
        corpus_pipeline.pack_sequences(spark, odd, sample_dir), "packed"
    )
    lengths = [
        len(tokenize_words(text)) + bool(tokenize_words(text))
        for text in EDGE_CASE_TEXTS
    ]
    # The duplicate row is packed only once.
    assert collect_sorted_tuples(packed_df.groupBy("doc_id").sum("n_tokens")) == list(
        enumerate(lengths)
    )
    assert (
        max(size for _, size in packed_df.groupBy("bin_id").sum("n_tokens").collect())
        == 2048
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input(spark, sample_dir, stage):
    assert stage(spark, documents(spark, []), sample_dir).count() == 0


def test_pipeline_retains_high_quality_and_drops_low_quality_documents(
    spark, sample_dir
):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, sample_dir), "doc_id"
        )
    }
    texts_df, labels_df = queries.read_labelled_corpus(spark, sample_dir)
    representatives_df = queries.near_duplicate_groups(spark, sample_dir).filter(
        "doc_id = component_id"
    )
    rows = (
        texts_df.join(labels_df, "doc_id")
        .join(representatives_df, "doc_id")
        .filter("n_shingles > 5")
        .collect()
    )
    assert not any(row.doc_id in packed_ids for row in rows if not row.quality)
    is_retained = [row.doc_id in packed_ids for row in rows if row.quality]
    assert sum(is_retained) >= 0.97 * len(is_retained)


def test_cli_writes_texts_referenced_by_packed_output(spark, sample_dir, tmp_path):
    corpus_pipeline.main(["--data", sample_dir, "--output", str(tmp_path)])
    *_, texts_df, packed_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n, _ in corpus_pipeline.STAGES
    )
    lengths = [
        (n, len(tokenize_words(text)) + 1)
        for n, text in collect_sorted_tuples(texts_df, "doc_id", "text")
    ]
    assert collect_sorted_tuples(packed_df.groupBy("doc_id").sum("n_tokens")) == lengths
