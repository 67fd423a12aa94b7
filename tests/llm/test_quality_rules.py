import random
from collections import Counter

import numpy as np
import pytest

from riskgauge.llm import queries
from riskgauge.llm.monotone_trees import ForestSettings, fit_forest
from riskgauge.llm.quality_rules import REPORTED_STATS, apply_rules, fit_rules
from tests.llm.corpus import (
    documents,
    junk,
    labels,
    make_edge_case_documents,
    prose,
    tokenize_words,
)
from tests.support import physical_plan


def reference_statistics(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_statistics(rows):
    for row in rows:
        assert tuple(row[name] for name in REPORTED_STATS) == reference_statistics(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)


@pytest.fixture(scope="module")
def forest(spark):
    rng = random.Random(1)
    texts = [
        (junk if n % 4 == 0 else prose)(rng, rng.randint(20, 200)) for n in range(200)
    ]
    quality_labels = [None if n % 50 == 1 else int(n % 4 > 0) for n in range(200)]
    return fit_rules(documents(spark, texts), labels(spark, quality_labels, "quality"))


def test_edge_case_statistics_match_reference(spark, forest):
    df = make_edge_case_documents(spark, "n_words", "KEPT", "features")
    rows = apply_rules(df, forest).collect()
    assert len(rows) == df.count() and rows[0].features == "taken"
    assert_statistics(rows)


def test_query_matches_reference(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    rows = (
        queries.quality_rule_verdicts(spark, sample_dir)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert_statistics(rows)


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs_df, labels_df = queries.read_labelled_corpus(spark, sample_dir)
    scored_df = apply_rules(
        docs_df, fit_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = labels_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "quality AS good"
    )
    rows = scored_df.join(held_out_df, "doc_id").filter("n_words >= 10").collect()
    assert np.mean([row.kept == row.good for row in rows]) >= 0.96


def test_forest_rejects_junk_that_passes_base_rules(spark, forest):
    clean_text = prose(random.Random(2), 90)
    rows = apply_rules(
        documents(spark, [clean_text, clean_text.replace(" ", "### ")]), forest
    ).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(3)
    features = rng.random((800, 3))
    targets = np.sin(9 * features).sum(axis=1) + features @ [2, -2, 0] > 0
    forest = fit_forest(
        features, targets, np.array([1, -1, 0]), ForestSettings(feature_share=1)
    )
    diffs = []
    for feature in range(3):
        grid = np.repeat(features[:60], 50, axis=0)
        grid[:, feature] = np.tile(np.linspace(-0.1, 1.1, 50), 60)
        diffs.append(np.diff(forest.margins(grid).reshape(60, 50)))
    assert diffs[0].min() >= 0 and diffs[0].max() > 0
    assert diffs[1].max() <= 0 and diffs[1].min() < 0
    assert diffs[2].min() < 0 < diffs[2].max()


def test_only_base_rules_reject_without_labels(spark):
    empty_df = documents(spark, [])
    forest = fit_rules(empty_df, labels(spark, [], "quality"))
    assert apply_rules(empty_df, forest).count() == 0
    assert all(
        r.kept != r.base_failed
        for r in apply_rules(make_edge_case_documents(spark), forest).collect()
    )


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark, forest):
    plan = physical_plan(apply_rules(documents(spark, ["a"]), forest).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
