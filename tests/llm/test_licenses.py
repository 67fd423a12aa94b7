import random
import re
from collections import Counter

import pytest

from riskgauge.llm import licenses, queries
from riskgauge.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    TEMPLATES,
    Template,
)
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_documents,
    prose,
    count_scratch_tables,
)
from tests.support import physical_plan, collect_sorted_tuples


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_license_summary(text):
    words = split(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in BASE_PHRASES
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    first_and_last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        *first_and_last,
        ",".join(sorted({label for _, label in matches})),
    )


def assert_summary(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents").collect()
    expected = {row.doc_id: reference_license_summary(row.text) for row in docs}
    rows = queries.license_summary(spark, data_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert tuple(row)[1:6] == expected[row.doc_id]
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
    return rows


def test_query_matches_brute_force_and_adds_labels(spark, sample_dir):
    labels = {row.labels for row in assert_summary(spark, sample_dir)}
    assert labels == {"", "mit", "apache", "gpl", "cc-by-nc", "all-rights-reserved"}


def test_handles_edge_case_rows_and_adjacent_phrases(spark, tmp_path):
    texts = [
        "MIT License",
        "mit mit license mit_license\nMIT-LICENSE license apache license",
        "general public general public license, public license",
        "submit license; mit licenses; mit licenseé; MİT LICENSE; mit license",
        "apache license " * 3000,
    ]
    extra_df = documents(spark, texts, ids=range(100, 105))
    docs_df = make_edge_case_documents(spark).union(extra_df).union(extra_df.limit(2))
    docs_df = docs_df.selectExpr(
        "*", "1 AS words", "2 AS width", "3 AS label", "4 AS start"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_summary(spark, str(tmp_path))
    assert licenses.license_spans(documents(spark, [])).count() == 0


def test_rows_with_null_or_duplicate_ids_are_summarized_separately(spark, tmp_path):
    texts = [
        "MIT license",
        "the Apache License",
        "nothing",
        "a General Public License",
        "plain",
    ]
    ids = [1, 1, 1, None, None]
    documents(spark, texts, ids=ids).write.parquet(str(tmp_path / "documents.parquet"))
    actual = Counter(
        row[:6] for row in queries.license_summary(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (doc_id, *reference_license_summary(text)) for doc_id, text in zip(ids, texts)
    )


@pytest.mark.parametrize("change", ["none", "insert", "delete", "replace"])
def test_finds_notices_across_adjacent_alignment_diagonals(spark, change):
    rng, texts, expected = random.Random(7), [], []
    for doc_id, notice in enumerate(LICENSE_NOTICES):
        words = split(notice.text)
        length = len(words)
        for pos in (14, 7):
            edits = {"insert": ["new", words[pos]], "delete": [], "replace": ["new"]}
            words[pos : pos + 1] = edits.get(change, [words[pos]])
        texts.append(" ".join([prose(rng, 50), *words, prose(rng, 9)]))
        similarity = pytest.approx(1 - 2 * (change != "none") / length)
        expected.append(
            (doc_id, notice.label, 50, 50 + len(words), similarity, " ".join(words))
        )
    spans_df = licenses.license_spans(documents(spark, texts), LICENSE_NOTICES)
    assert collect_sorted_tuples(spans_df.drop("template", "row_key")) == expected


def test_rejects_candidates_below_similarity_threshold(spark):
    words = [f"w{n}" for n in range(40)]
    texts = list(
        map(" ".join, (words[:32], words[:31], words[20:] + words[:20], words[8:]))
    )
    spans_df = licenses.license_spans(
        documents(spark, texts), [Template("own", " ".join(words))]
    )
    assert collect_sorted_tuples(spans_df, "doc_id", "start_word", "end_word") == [
        (0, 0, 32),
        (3, 0, 32),
    ]


@pytest.mark.parametrize("missing", [0, 2])
def test_span_excludes_notice_words_repeated_in_surrounding_text(spark, missing):
    texts, expected = [], []
    for doc_id, notice in enumerate(LICENSE_NOTICES):
        words = split(notice.text)
        similarity = pytest.approx(1 - missing / len(words))
        del words[9 : 9 + missing]
        texts.append(" ".join(words[:3] * 4 + words + words[-3:] * 4))
        expected.append((doc_id, 12, 12 + len(words), similarity))
    spans_df = licenses.license_spans(documents(spark, texts), LICENSE_NOTICES)
    assert (
        collect_sorted_tuples(
            spans_df, "doc_id", "start_word", "end_word", "similarity"
        )
        == expected
    )


def test_finds_each_copy_of_long_license_with_repeated_phrases(spark):
    # A synthetic license that, like real ones, repeats the same phrase throughout.
    license_text = " ".join(
        f"a{n} b{n} c{n} of the work d{n} e{n} f{n} g{n}" for n in range(60)
    )
    filler = "some part of the work " * 40
    texts = [
        f"{license_text} {license_text} {license_text}",
        f"{filler} {license_text} {filler}",
        filler * 9,
    ]
    spans_df = licenses.license_spans(
        documents(spark, texts), [Template("own", license_text)]
    )
    assert collect_sorted_tuples(
        spans_df, "doc_id", "start_word", "end_word", "similarity"
    ) == [
        (0, 0, 600, 1),
        (0, 600, 1200, 1),
        (0, 1200, 1800, 1),
        (1, 200, 800, 1),
    ]


def test_finds_each_notice_within_max_edit_distance_exactly_once(spark):
    rng = random.Random(11)
    texts = []
    min_similarity = {}
    for doc_id in range(700):
        words = split(LICENSE_NOTICES[doc_id % len(LICENSE_NOTICES)].text)
        n_edits = rng.randint(1, len(words) * licenses.MAX_EDIT_PERCENT // 100)
        min_similarity[doc_id] = 1 - n_edits / len(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([["new", words[pos]], [], ["new"]])
        texts.append(" ".join([prose(rng, 20), *words, prose(rng, 20)]))
    matches = collect_sorted_tuples(
        licenses.license_spans(documents(spark, texts), LICENSE_NOTICES),
        "doc_id",
        "similarity",
    )
    assert [doc_id for doc_id, _ in matches] == list(min_similarity)
    assert not [
        doc_id
        for doc_id, similarity in matches
        if similarity < min_similarity[doc_id] - 1e-9
    ]


def test_finds_notice_when_spurious_hits_outvote_each_fragment(spark):
    # A synthetic notice, split into short fragments by insertions and preceded by its own prefix.
    words = [f"w{n}" for n in range(40)]
    insert_positions = (5, 10, 15, 20, 24, 28, 32, 36)
    text = " ".join(
        words[:7]
        + ["new " * (n in insert_positions) + word for n, word in enumerate(words)]
    )
    spans_df = licenses.license_spans(
        documents(spark, [text]), [Template("own", " ".join(words))]
    )
    assert collect_sorted_tuples(spans_df, "start_word", "end_word", "similarity") == [
        (7, 55, pytest.approx(0.8))
    ]


def test_every_template_matches_itself_without_python_udfs(spark, monkeypatch):
    original_materialize = licenses.materialize
    plans = []

    def materialize_spy(df, *args):
        plans.append(physical_plan(df))
        return original_materialize(df, *args)

    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    tables_before = count_scratch_tables(spark)
    spans_df = licenses.license_spans(documents(spark, [text for _, text in TEMPLATES]))
    assert spans_df.where("doc_id = template AND similarity = 1").count() == len(
        TEMPLATES
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
    assert len(plans) == 4 and count_scratch_tables(spark) - tables_before == {
        "license-spans": 1
    }
    with pytest.raises(ValueError, match="need words"):
        licenses.license_spans(documents(spark, []), [Template("empty", "...")])
