import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskgauge.llm import bounded, line_dedup, queries, queries_sql
from riskgauge.llm.line_dedup import strip_boilerplate
from tests.llm.corpus import documents, make_edge_case_documents, run_corpus_sql
from tests.support import (
    assert_same_rows,
    physical_plan,
    shuffle_keys,
    collect_sorted_tuples,
)


def run_line_dedup(df, **options):
    result_df = strip_boilerplate(df, F.col("source"), **options)
    return [text for _, text in collect_sorted_tuples(result_df, "doc_id", "text")]


def test_query_matches_reference_sql(spark, sample_dir, monkeypatch):
    expected = run_corpus_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, sample_dir)
    assert any(expected["n_dropped_lines"].to_pylist())
    assert_same_rows(queries.texts_without_boilerplate(spark, sample_dir), expected)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", -1)
    assert_same_rows(queries.texts_without_boilerplate(spark, sample_dir), expected)


def test_boilerplate_thresholds_apply_per_site(spark):
    texts = [
        "menu\na",
        " menu\r\n\nb\nmenu",
        "menu",
        "c",
        "menu\nd",
        "menu\nmenu\nmenu",
        "e",
        "f",
    ]
    docs_df = documents(spark, texts, [None] * 4 + ["large"] * 4)
    assert run_line_dedup(docs_df, max_ratio=0.5, min_pages=2) == [
        "a",
        "\nb",
        "",
        *texts[3:],
    ]
    assert run_line_dedup(docs_df, max_ratio=0.5, min_pages=4) == texts


def test_duplicate_pages_can_be_counted_once(spark):
    docs_df = documents(spark, ["story\nfooter"] * 6 + ["a\nfooter", "b\nfooter"])
    assert run_line_dedup(docs_df, min_pages=3) == [""] * 6 + ["a", "b"]
    assert run_line_dedup(docs_df, min_pages=3, copies_count_once=True) == [
        "story"
    ] * 6 + ["a", "b"]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = make_edge_case_documents(
        spark, "page", "dropped", "SPLIT", "site", "line", "lines"
    )
    result_df = strip_boilerplate(
        docs_df.withColumn("n_lines", F.lit("old")), F.col("source")
    )
    assert collect_sorted_tuples(result_df, *docs_df.columns) == collect_sorted_tuples(
        docs_df
    )
    counts = collect_sorted_tuples(result_df, "text", "n_lines", "n_dropped_lines")
    assert all(
        (n, d) == (0 if t is None else t.count("\n") + 1, 0) for t, n, d in counts
    )
    assert run_line_dedup(docs_df.filter("doc_id = 3"), min_pages=2) == ["", ""]
    assert run_line_dedup(documents(spark, [])) == []


def test_strips_boilerplate_from_text_with_many_lines(spark):
    long_text = "\n".join(f"menu\nline {n}" for n in range(50_000))
    docs_df = documents(spark, [long_text, "menu"])
    assert run_line_dedup(docs_df, min_pages=2) == [long_text.replace("menu\n", ""), ""]


@pytest.mark.parametrize(
    ("listed_lines", "min_pages"), [(1_000, 5), (0, 5), (1_000, 2)]
)
def test_skewed_hosts_match_python_reference_on_both_query_plans(
    spark, tmp_path, monkeypatch, no_broadcasts, listed_lines, min_pages
):
    monkeypatch.setattr(line_dedup, "MAX_LISTED_LINES", listed_lines)
    rng = random.Random(9)
    hosts = ["large"] * 900 + ["small"] * 60
    pages = [[f"line {int(rng.paretovariate(0.4))}" for _ in range(4)] for _ in hosts]
    pages_per_host = Counter(hosts)
    pages_per_line = Counter(
        (host, line) for host, page in zip(hosts, pages) for line in set(page)
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > 0.01
    }
    expected = [
        [line for line in p if (h, line) not in boilerplate]
        for h, p in zip(hosts, pages)
    ]

    docs_df = documents(spark, list(map("\n".join, pages)), hosts)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stripped_df = queries.texts_without_boilerplate(
        spark, str(tmp_path), min_pages=min_pages
    )
    shuffles_texts = shuffle_keys(physical_plan(stripped_df)) != ["site"]
    assert shuffles_texts == (listed_lines == 0)
    assert collect_sorted_tuples(stripped_df, "doc_id", "text") == list(
        enumerate(map("\n".join, expected))
    )
