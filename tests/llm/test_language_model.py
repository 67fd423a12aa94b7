import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from riskgauge.llm import queries
from riskgauge.llm.arrays import sizes_to_offsets
from riskgauge.llm.attention import (
    WEIGHT_NAMES,
    CodeTree,
    TextScorer,
    ModelShape,
    Trainer,
    compute_gradients,
    compute_decision_updates,
)
from riskgauge.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_texts,
)
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_documents,
    prose,
    count_scratch_tables,
    tokenize_words,
)

SHAPE = ModelShape(width=8, stride=4, overlap=3)
IDS = 9
BYTES = [bytes([byte]) for byte in range(256)]
FAST_SETTINGS = LanguageModelSettings(
    warm_up_rows=20, warm_up_steps=60, frequent_words=30
)


def flat(texts):
    return np.array([n for text in texts for n in text], int), sizes_to_offsets(
        [*map(len, texts)]
    )


def make_repeating_sequences(rng, count):
    """Generate token sequences made of (x, 0, x) triples, where x is a random token ID."""
    return [
        [n for token in rng.integers(1, IDS, 8) for n in (token, 0, token)]
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model():
    ids, offsets = flat(make_repeating_sequences(np.random.default_rng(12), 300))
    trainer = Trainer(np.append(np.bincount(ids, minlength=IDS), len(offsets)), SHAPE)
    trainer.warm_up(ids, offsets, 400)
    return trainer.model


def reference_token_scores(model, text):
    """Compute a text's log10 probability one token at a time, without batching."""
    inputs = [IDS] * (SHAPE.overlap + 1) + list(text)
    total = 0.0
    for pos, target in enumerate([*text, IDS]):
        context = model.embeddings[
            inputs[pos - pos % SHAPE.stride : pos + SHAPE.overlap + 1]
        ]
        weights = np.exp(
            context @ (context[-1] @ model.matching)
            + model.distances[: len(context)][::-1]
        )
        state = context[-1] + weights @ context @ model.mixing / weights.sum()
        state[-1] = 1
        while target < len(model.tree.parents):
            side = model.tree.sides[target]
            target = model.tree.parents[target]
            total -= math.log10(
                1 + math.exp(-side * state @ model.decisions[target - IDS - 1])
            )
    return total


def assert_base_scores(rows, texts, train_texts):
    counts = Counter(
        word for text in train_texts for word in [*tokenize_words(lower(text)), None]
    )
    for row in rows:
        token_counts = [
            counts[word] for word in [*tokenize_words(lower(texts[row.doc_id])), None]
        ]
        expected = sum(
            math.log10((n + 1) / (row.train_tokens + len(counts) + 1))
            for n in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10, abs=1e-12)
        assert -math.inf < row.score < 0
    assert {row.train_tokens for row in rows} == {counts.total()}


def test_batched_windows_score_every_token_once(model):
    rng = np.random.default_rng(13)
    texts = [rng.integers(0, IDS, length).tolist() for length in [*range(14), 1500, 0]]
    expected = [reference_token_scores(model, text) for text in texts]
    assert TextScorer(model).log10_probabilities(*flat(texts)) == pytest.approx(
        expected, rel=1e-4
    )


def test_hierarchical_softmax_probabilities_sum_to_one(model):
    nodes, sides, offsets = model.tree.paths()
    branch_log_probs = -np.logaddexp(
        0, -sides * (model.decisions[nodes] @ np.linspace(-1, 1, SHAPE.width))
    )
    assert np.exp(
        np.add.reduceat(branch_log_probs, offsets[:-1])
    ).sum() == pytest.approx(1)


def test_attention_learns_dependencies_beyond_previous_token(model):
    valid = [1, 0, 1, 2, 0, 2, 3, 0, 3]
    corrupted = [1, 0, 3, 2, 0, 1, 3, 0, 2]
    valid_score, corrupted_score = TextScorer(model).log10_probabilities(
        *flat([valid, corrupted])
    )
    assert valid_score > corrupted_score + 3


@pytest.mark.parametrize(
    "name", ["embeddings", "matching", "mixing", "distances", "decisions"]
)
@pytest.mark.parametrize("crown_nodes", [0, 3, IDS])
def test_gradients_match_finite_differences(model, name, crown_nodes):
    text = [3, 1, 4, 1, 5, 0, 2, 6]
    inputs, targets, _ = model.windows(*flat([text]))
    inputs = np.lib.stride_tricks.sliding_window_view(inputs, 7)[::4]
    paths = model.tree.split_paths(crown_nodes)
    rows, grads = compute_gradients(model, paths, inputs, targets.reshape(-1, 4))[name]
    assert rows is ... or len(set(rows)) == len(rows)
    delta = 1e-4 * np.random.default_rng(14).standard_normal(getattr(model, name).shape)
    float64_model = model._replace(embeddings=model.embeddings.astype(float))
    score_plus, score_minus = (
        reference_token_scores(
            float64_model._replace(**{name: getattr(model, name) + step}), text
        )
        for step in (delta, -delta)
    )
    assert (score_plus - score_minus) / 2 * math.log(10) == pytest.approx(
        (grads * delta[rows]).sum(), rel=1e-2
    )


@pytest.mark.parametrize("ids", [2, 255, 256, 3_000])
def test_tiles_cover_token_paths_without_duplicate_nodes(ids):
    rng = np.random.default_rng(16)
    tree = CodeTree.from_counts(1 / np.arange(1, ids + 1))
    targets = rng.zipf(1.3, (3, 203)) % (ids + 1) - 1
    targets[1] = -1
    nodes, sides, offsets = tree.paths()
    for batch, tiles in zip(targets, tree.split_paths().tiles(targets), strict=True):
        expected = [
            (slot, nodes[branch], sides[branch])
            for slot in np.flatnonzero(batch >= 0)
            for branch in range(offsets[batch[slot]], offsets[batch[slot] + 1])
        ]
        tile, node, token = nonzero_idx = tiles.sides.nonzero()
        branches = zip(
            tiles.slots[tile, token], tiles.nodes[tile, node], tiles.sides[nonzero_idx]
        )
        assert sorted(branches) == sorted(expected)
        assert all(
            len(set(node_ids[node_ids >= 0])) == (node_ids >= 0).sum()
            for node_ids in tiles.nodes
        )


@pytest.mark.parametrize(
    "shape", [SHAPE, ModelShape(width=5, stride=3, overlap=4), ModelShape()]
)
def test_multi_batch_steps_match_sequential_adagrad(shape):
    ids, offsets = flat(make_repeating_sequences(np.random.default_rng(17), 60))
    counts = np.append(np.bincount(ids, minlength=IDS), len(offsets))
    trainer = Trainer(counts, shape)
    reference = Trainer(counts, shape).model
    paths, (inputs, targets) = reference.tree.split_paths(), trainer._examples(
        ids, offsets
    )
    batches = np.arange(120).reshape(40, 3)
    trainer._steps(paths, inputs, targets, batches)
    squared_grads = {
        name: np.ones_like(getattr(reference, name)) for name in WEIGHT_NAMES
    }
    for batch in batches:
        for name, (rows, grads) in compute_gradients(
            reference, paths, inputs[batch], targets[batch]
        ).items():
            squared_grads[name][rows] += grads**2
            getattr(reference, name)[rows] += 0.3 * (
                grads / np.sqrt(squared_grads[name][rows])
            )
    for name in WEIGHT_NAMES:
        np.testing.assert_allclose(
            getattr(trainer.model, name), getattr(reference, name), atol=1e-5
        )


def test_newton_step_increases_likelihood_of_observed_texts(model):
    texts = flat(np.random.default_rng(15).integers(0, IDS, (40, 30)))
    scorer = TextScorer(model)
    scorer.observe(*texts)
    nodes, sums = scorer.decision_sums()
    decisions = model.decisions.copy()
    decisions[nodes] += compute_decision_updates(sums)
    updated_scores = TextScorer(
        model._replace(decisions=decisions)
    ).log10_probabilities(*texts)
    assert updated_scores.sum() > 0.9 * scorer.log10_probabilities(*texts).sum()


def test_training_on_texts_outside_warm_up_sample_improves_score(spark):
    texts = [prose(random.Random(n), 80) for n in range(40)]
    no_warm_up = LanguageModelSettings(warm_up_bytes=0)
    untrained, trained = (
        fit_language_model(documents(spark, t), BYTES, no_warm_up)
        for t in ([], texts[1:])
    )
    before, after = (
        score_texts(documents(spark, texts[:1]), m).collect()
        for m in (untrained, trained)
    )
    assert after[0].score > 0.8 * before[0].score
    assert_base_scores(before, texts, [])


def test_texts_outside_warm_up_sample_update_tree_and_all_weights(spark):
    texts = [prose(random.Random(n), 80) for n in range(40)] + ["quick jinx"]
    no_warm_up = LanguageModelSettings(warm_up_bytes=0)
    initial, fitted = (
        fit_language_model(documents(spark, t), BYTES, no_warm_up).attention
        for t in ([], texts)
    )
    corpus_bytes = "".join(
        f" {word}" for text in texts for word in tokenize_words(text)
    ).encode()
    counts = np.append(np.bincount(list(corpus_bytes), minlength=256), len(texts) + 1)
    np.testing.assert_array_equal(
        (fitted.embeddings != initial.embeddings).any(axis=1), counts > 0
    )
    np.testing.assert_array_equal(
        fitted.tree.parents, CodeTree.from_counts(counts + 0.02).parents
    )
    for name in ("matching", "mixing", "distances"):
        assert not np.allclose(getattr(fitted, name), getattr(initial, name))


def test_training_uses_every_shard_and_is_independent_of_partitioning(spark):
    texts = [f"{prose(random.Random(n), 400)} {n}" for n in range(10)]
    docs_df = documents(spark, texts, ids=[None, None, 1, 1, *range(2, 8)])
    sharded_settings = replace(FAST_SETTINGS, warm_up_bytes=0, shard_subwords=4_000)
    initial, fitted, repartitioned = (
        fit_language_model(df, BYTES, sharded_settings).attention
        for df in (docs_df.limit(0), docs_df, docs_df.repartition(5))
    )
    assert (
        (fitted.embeddings != initial.embeddings)[list(b"0123456789")].any(axis=1).all()
    )
    for name in ("embeddings", "matching", "mixing", "distances", "decisions"):
        np.testing.assert_allclose(
            getattr(fitted, name), getattr(repartitioned, name), atol=1e-3
        )


def test_query_matches_brute_force_counts_and_has_low_held_out_perplexity(
    spark, sample_dir
):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert_base_scores(
        rows, texts, [texts[row.doc_id] for row in rows if not row.held_out]
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        10
        ** (
            -sum(row.score for row in held_out)
            / sum(row.n_subwords for row in held_out)
        )
        < 100
    )


def test_scores_edge_case_rows_and_joins_rare_words(spark):
    docs_df = make_edge_case_documents(spark, "score", "row", "key", "count")
    train_df = docs_df.filter("doc_id IS NULL OR doc_id != 6")
    fitted = fit_language_model(train_df, BYTES, FAST_SETTINGS)
    assert 0 < len(fitted.frequent.keys) <= 30 < fitted.distinct_words
    tables_before = count_scratch_tables(spark)
    scored_rows = score_texts(docs_df, fitted).collect()
    assert count_scratch_tables(spark) - tables_before == {"text-scores": 1}
    assert len(scored_rows) == docs_df.count()
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert_base_scores(scored_rows, texts, [row.text for row in train_df.collect()])
    assert score_texts(documents(spark, []), fitted).count() == 0
