import random
import re
from collections import Counter

import pytest

from riskgauge.llm import queries, queries_sql
from riskgauge.llm.spelling import (
    MAX_LITERAL_LENGTH,
    SpellingSettings,
    group_spelling_variants,
    group_variants,
    generate_rotations,
)
from tests.llm.corpus import documents, lower, make_edge_case_documents, run_corpus_sql
from tests.support import assert_same_rows, collect_sorted_tuples

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    shorter, longer = sorted((a, b), key=len)
    first_diff = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return longer[first_diff + 1 :] == shorter[first_diff + (len(a) == len(b)) :]


def brute_force_groups(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Compute the expected variant groups by comparing all pairs of words."""
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocab if one_edit_apart(word, other)]
        for word in vocab
    }
    forms = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-vocab[other], other), default=None)
        forms[word] = best if best and vocab[best] >= 2 * vocab[word] else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return sorted(
        (
            word,
            form,
            find_root(word),
            vocab[word],
            len(neighbours[word]),
            vocab.get(form),
        )
        for word, form in forms.items()
    )


def run_group_variants(spark, counts, **settings):
    counts_df = spark.createDataFrame(list(counts), "word string, n bigint")
    return collect_sorted_tuples(
        group_variants(counts_df, SpellingSettings(**settings)), *COLUMNS
    )


def test_dense_vocabulary_with_ties_and_doubled_letters_matches_brute_force(
    spark, no_broadcasts
):
    rng = random.Random(1)
    words = {"".join(rng.choices("abÀÿ😀", k=rng.randint(1, 6))) for _ in range(1500)}
    counts = Counter({word: 2 ** rng.randint(0, 6) for word in sorted(words)})
    expected = brute_force_groups(counts, min_length=1, min_count=1)
    assert (
        run_group_variants(spark, counts.items(), min_length=1, min_count=1) == expected
    )
    assert any(form != root for _, form, root, *_ in expected if form)


def test_long_variant_chain_resolves_to_single_root(spark):
    chain = [("steps" + "s" * length, 3 * 2**length) for length in range(40)]
    rows = run_group_variants(
        spark, [*chain, (None, 9), ("step\0", 9), ("stepz", None)]
    )
    assert [(word, root) for word, _, root, *_ in rows] == [
        (w, chain[-1][0]) for w, _ in chain
    ]


def test_groups_very_long_words_in_linear_space(spark):
    rng = random.Random(2)
    counts = Counter()
    for length in (
        MAX_LITERAL_LENGTH,
        MAX_LITERAL_LENGTH + 1,
        2 * MAX_LITERAL_LENGTH + 1,
        20_000,
    ):
        word = "".join(rng.choices("abé", k=length))
        counts[word] = 50
        for position in (0, length // 2, length - 1):
            counts[word[:position] + word[position + 1 :]] += 3
            counts[word[:position] + "z" + word[position + 1 :]] += 4
        counts["z" + word[1:-1] + "z"] = 3
    assert run_group_variants(spark, counts.items()) == brute_force_groups(counts)
    assert max(len(prefix) for prefix, _ in generate_rotations(word)) < 100


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.SPELLING_GROUPS, sample_dir)
    assert_same_rows(queries.spelling_groups(spark, sample_dir), expected)


def test_lowercases_only_ascii_letters(spark):
    df = documents(spark, ["ÉCOLE École, école"] * 3 + ["école-école;école"] * 3)
    assert collect_sorted_tuples(group_spelling_variants(df), *COLUMNS) == [
        ("École", "école", "école", 6, 1, 12),
        ("école", None, "école", 12, 1, None),
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    df = make_edge_case_documents(spark, "word", "n", "run", "place")
    texts = (lower(row.text) for row in df.collect())
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    assert collect_sorted_tuples(
        group_spelling_variants(df), *COLUMNS
    ) == brute_force_groups(counts)
    empty_df = group_spelling_variants(documents(spark, []))
    assert (tuple(empty_df.columns), empty_df.count()) == (COLUMNS, 0)


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="more frequent"):
        SpellingSettings(dominance=1)
