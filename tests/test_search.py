"""Compare multi-pattern search with brute-force substring matching on synthetic text."""

import random
from datetime import datetime

import pytest

from riskgauge.operators import search
from tests.support import create_input_df, physical_plan, collect_sorted_tuples


@pytest.mark.parametrize("characters", [search.CHARACTERS_PER_AUTOMATON, 70_000])
def test_search_matches_brute_force_for_many_phrases_with_shared_prefix(
    spark, monkeypatch, characters
):
    monkeypatch.setattr(search, "CHARACTERS_PER_AUTOMATON", characters)
    rng = random.Random(31)
    phrases = [f"Shares of {n}" for n in range(10_000)] + [
        "SHARES OF 7",
        "of 12",
        "É😀",
        "",
        None,
    ]

    def generate_text():
        fragments = (
            f"shares OF {rng.randrange(10**5)}{rng.choice(['', ' é😀'])}"
            for _ in range(3)
        )
        return rng.choice(
            [None, "shares", " of 1", ", ".join(fragments), ", ".join(fragments)]
        )

    texts = [(generate_text(), generate_text()) for _ in range(150)]
    rows = [
        (n, datetime(2025, 1, 1), "en", *fields, None) for n, fields in enumerate(texts)
    ]
    queries_df = create_input_df(
        spark, "news_queries", [(p, n, "market") for n, p in enumerate(phrases)]
    )
    matches_df = search.search_articles(
        create_input_df(spark, "articles", rows), queries_df
    )
    lowercase_texts = [
        [field.lower() for field in fields if field is not None] for fields in texts
    ]
    assert collect_sorted_tuples(matches_df, "article_id", "query_rank") == [
        (article_id, rank)
        for article_id, fields in enumerate(lowercase_texts)
        for rank, phrase in enumerate(map(str.lower, phrases[:-1]))
        if any(phrase in field for field in fields)
    ]
    plan = physical_plan(matches_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1
