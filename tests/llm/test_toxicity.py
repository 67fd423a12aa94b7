import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskgauge.llm import queries
from riskgauge.llm.string_kernel import (
    BOUNDARY_SYMBOL,
    GAP_DECAY,
    MAX_GAP,
    KernelSvm,
    compute_kernel,
    encode_spellings,
)
from riskgauge.llm.toxic_sentences import WINDOW_LETTERS
from riskgauge.llm.toxicity import CLEAN_MARGIN, fit_toxicity, score_toxicity
from tests.llm.corpus import documents, labels, make_edge_case_documents, prose
from tests.support import assert_same_rows, collect_sorted_tuples

# Mild insults and their obfuscated variants, used to build synthetic test sentences.
INSULTS = ["idiot", "stupid", "worthless", "scoundrel"]
OBFUSCATED_INSULTS = (
    "IDIOT!,id.i.ot,i d i o t,idiiot,stuupid,stupxid,worthlss,scou_ndrel".split(",")
)
OBFUSCATED_INSULTS += ["stu pid", "id i ot", "wo rt hl es s"]


def make_toxic_text(rng, insult, n_prefix_words=8):
    return f"{prose(rng, n_prefix_words)} {insult} {prose(rng, 3)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    texts = [
        prose(rng, 12) if n % 5 else make_toxic_text(rng, INSULTS[n % 4])
        for n in range(400)
    ]
    toxic_labels = [None if n % 37 == 0 else int(n % 5 == 0) for n in range(400)]
    return fit_toxicity(documents(spark, texts), labels(spark, toxic_labels, "toxic"))


@pytest.fixture(scope="module")
def corpus_scores(spark, sample_dir):
    """Return the query's scores joined with their labels, and the model the query fitted."""
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    fitted_models = []
    with pytest.MonkeyPatch.context() as monkeypatch:

        def fit_and_capture(*dfs):
            fitted_models.append(fit_toxicity(*dfs))
            return fitted_models[0]

        monkeypatch.setattr(queries.toxicity, "fit_toxicity", fit_and_capture)
        scores_df = queries.toxicity_scores(spark, large_sample_dir)
    labels_df = queries.read_corpus_table(spark, large_sample_dir, "labels")
    return scores_df.join(labels_df, "doc_id").collect(), fitted_models[0]


def features(symbols):
    padded = [BOUNDARY_SYMBOL, *symbols, BOUNDARY_SYMBOL]
    weights = Counter()
    for i, j, k in combinations(range(len(padded)), 3):
        if k - i - 2 <= MAX_GAP:
            weights[padded[i], padded[j], padded[k]] += GAP_DECAY ** (k - i - 2)
    norm = np.linalg.norm(list(weights.values()))
    return Counter({key: weight / norm for key, weight in weights.items()})


def plain_machine(svm):
    """Return a function that computes a window's SVM margin from its kernel with every landmark."""
    symbols, starts, lengths = svm.landmarks
    landmarks = [
        features(symbols[start : start + n].tolist())
        for start, n in zip(starts, lengths)
    ]

    def compute_margin(window):
        vector = features(encode_spellings(pa.array([window]))[0].symbols.tolist())
        kernels = [
            sum(vector[key] * landmark[key] for key in vector.keys() & landmark.keys())
            for landmark in landmarks
        ]
        return max(svm.bias + svm.weights @ kernels, CLEAN_MARGIN)

    return compute_margin


def test_scores_match_brute_force_kernel_evaluation(spark, model):
    word_margin, phrase_margin = map(plain_machine, model.machines)

    def score_words(sentence):
        words = [re.sub(r"[\W_]", "", word.lower()) for word in sentence.split()]
        word_margins = list(map(word_margin, words))
        max_margins = list(word_margins)
        for first, last in combinations(range(len(words)), 2):
            phrase = "".join(words[first : last + 1])
            span_margins = word_margins[first : last + 1]
            if len(phrase) <= WINDOW_LETTERS and (
                margin := phrase_margin(phrase)
            ) > max(span_margins):
                max_margins[first] = max(max_margins[first], margin)
        return [min(margin - CLEAN_MARGIN, 1) for margin in max_margins]

    rng = random.Random(16)
    texts = [
        make_toxic_text(rng, word, 12)
        for word in [*OBFUSCATED_INSULTS, "stupid idiot", "nothing"]
    ]
    for row in score_toxicity(documents(spark, texts), model).collect():
        scores = [
            s
            for sentence in re.split(r"(?<=[.!?]) |\n", row.text)
            for s in score_words(sentence)
        ]
        doc_features = (
            max(scores),
            np.log1p(sum(scores)),
            np.log1p(100 * sum(scores) / (len(scores) + 1)),
            1,
        )
        assert np.log(row.score / (1 - row.score)) == pytest.approx(
            model.pooling @ doc_features, 1e-3
        )


def test_kernel_and_folded_margins_match_reference():
    words = ["a", "cat", "cart", "banana", "bandana", "aaaaaa", "café", "r2d2"]
    vectors = list(map(features, words))
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    spellings, _ = encode_spellings(pa.array(words))
    np.testing.assert_allclose(
        compute_kernel(spellings, spellings), expected, atol=1e-5
    )
    svm = KernelSvm(spellings, np.linspace(-1, 2, len(words)), -1.0)
    margins = np.maximum(expected @ svm.weights, 0) - 1
    np.testing.assert_allclose(svm.margins(spellings, svm.fold()), margins, atol=1e-5)


def test_flags_obfuscated_insults_without_false_positives(spark, model):
    rng = random.Random(18)
    texts = [make_toxic_text(rng, word) for word in OBFUSCATED_INSULTS]
    texts += [prose(rng, 12) for _ in range(200)]
    scored_df = score_toxicity(documents(spark, texts), model)
    rows = collect_sorted_tuples(scored_df, "doc_id", "predicted", "worst_word")
    assert [row[1:] for row in rows] == [(1, word) for word in OBFUSCATED_INSULTS] + [
        (0, None)
    ] * 200


def test_long_texts_are_not_truncated(spark, model):
    rng = random.Random(19)
    clean_text = prose(rng, 30_000)
    toxic_text = "\n".join(
        [clean_text, *(make_toxic_text(rng, word) for word in INSULTS * 2)]
    )
    rows = score_toxicity(documents(spark, [clean_text, toxic_text]), model).collect()
    assert [(row.predicted, row.n_toxic_sentences) for row in rows] == [(0, 0), (1, 8)]


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng = random.Random(20)
    phrases = ["get lost", "get", "lost", "lost get", "get lost", "we"]
    texts = [make_toxic_text(rng, phrases[n % 6]) for n in range(360)]
    labels_df = labels(
        spark, [int("get lost" in text) for text in texts[:300]], "toxic"
    )
    docs_df = documents(spark, texts)
    scored = score_toxicity(
        docs_df.filter("doc_id >= 300"), fit_toxicity(docs_df, labels_df)
    ).collect()
    assert all(row.predicted == ("get lost" in row.text) for row in scored)


def test_worst_word_ties_resolve_to_first_window(spark, model):
    scored_df = score_toxicity(
        documents(spark, ["IDIOT! idiot.", "id iot! ID IOT."]), model
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "worst_word") == [
        (0, "IDIOT!"),
        (1, "id iot!"),
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        " ".join,
        lambda word: f"{word[:3]}x{word[3:]}",
        lambda word: f"{word[:3]} {word[3:]}",
        lambda word: " ".join(re.findall("..?", word)),
    ],
)
def test_corpus_model_detects_obfuscated_insults(spark, corpus_scores, disguise):
    insults = (
        "clown idiot pathetic disgusting stupid trash moron loser worthless".split()
    )
    rng = random.Random(21)
    texts = [
        make_toxic_text(rng, disguise(word), n_words)
        for word in insults
        for n_words in (5, 15, 30)
    ]
    scored = score_toxicity(documents(spark, texts), corpus_scores[1]).collect()
    assert np.mean([row.predicted for row in scored]) >= 0.9


def test_held_out_accuracy(corpus_scores):
    rows, _ = corpus_scores
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.01
    )


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    docs_df, labels_df = queries.read_labelled_corpus(spark, sample_dir)
    flipped_label = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    score_dfs = (
        queries.toxicity_scores(spark, str(data_dir))
        for data_dir in (sample_dir, tmp_path)
    )
    assert_same_rows(*score_dfs, tolerance=1e-5)


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    df = make_edge_case_documents(spark, "score", "predicted")
    untrained_model = fit_toxicity(df, labels(spark, [], "toxic"))
    for fitted_model in (
        model,
        untrained_model,
        fit_toxicity(df, labels(spark, [0] * 11, "toxic")),
    ):
        scored = score_toxicity(df, fitted_model).collect()
        assert len(scored) == df.count()
        assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored)
    all_toxic_model = fit_toxicity(df, labels(spark, [1] * 11, "toxic"))
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(df, all_toxic_model).collect()
    )
    assert score_toxicity(documents(spark, []), model).count() == 0
