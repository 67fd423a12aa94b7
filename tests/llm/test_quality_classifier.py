import html
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskgauge.llm import bounded, queries
from riskgauge.llm.quality_classifier import (
    PRIOR_LIMITS,
    classify_quality,
    estimate_variance_components,
    fit_classifier,
    apply_site_priors,
    parse_site,
)
from tests.llm.corpus import documents, junk, labels, make_edge_case_documents, prose
from tests.support import assert_same_rows

PAGES_SCHEMA = "doc_id bigint, host string, path string, text_log_odds double"


@pytest.fixture(scope="module")
def pages(spark):
    """Build synthetic sites, each with one neutral page (negative id, text log-odds of zero)."""
    rng = np.random.default_rng(4)
    sites = [
        ("good", "a", 200, 0.95),
        ("bad", "a", 200, 0.05),
        ("sparse", "a", 1, 0.0),
        ("mixed", "wiki", 200, 0.9),
        ("mixed", "spam", 200, 0.2),
        ("good", "new", 0, 0.0),
        ("unseen", None, 0, 0.0),
        *((f"h{n}", path, 40, n % 2 * 0.8 + 0.1) for n in range(10) for path in "ab"),
    ]
    rows = [(-1 - n, host, path, 0.0) for n, (host, path, _, _) in enumerate(sites)]
    for host, path, count, good_rate in sites:
        for is_good in rng.random(count) < good_rate:
            rows.append((len(rows), host, path, 5.0 if is_good else -5.0))
    return spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)


def test_site_priors_decide_neutral_texts_and_shrink_sparse_sites(pages):
    rows = {row.doc_id: row for row in apply_site_priors(pages).collect()}
    good, bad, sparse, wiki, spam, new, unseen = (
        rows[-1 - n].quality for n in range(7)
    )
    assert bad < 0.15 < sparse < unseen < new < good
    assert spam < 0.35 and wiki > 0.8
    assert unseen == pytest.approx(np.mean([row.text_quality for row in rows.values()]))
    assert all(
        row.kept == (row.text_log_odds > 0) for row in rows.values() if row.doc_id >= 0
    )


def test_results_are_the_same_without_broadcasts(pages, monkeypatch):
    expected = apply_site_priors(pages).toArrow()
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", -1)
    assert_same_rows(apply_site_priors(pages.repartition(5)), expected)


def test_recovers_known_variance_components(spark):
    rng = np.random.default_rng(5)
    levels = ((0.1, (400, 1, 1)), (0.05, (400, 4, 1)), (0.2, (400, 4, 12)))
    values = 0.5 + sum(rng.normal(0, stddev, shape) for stddev, shape in levels)
    sums = [
        (h, 12, float(v.sum()), float(v @ v))
        for h, paths in enumerate(values)
        for v in paths
    ]
    stats_df = spark.createDataFrame(
        sums, "host_key long, pages long, good double, squares double"
    )
    assert estimate_variance_components(stats_df) == pytest.approx(
        (0.5, 0.1**2, 0.05**2, 0.2**2), rel=0.2
    )


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs_df, labels_df = queries.read_labelled_corpus(spark, sample_dir)
    scored_df = queries.classify_documents(
        docs_df, fit_classifier(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = labels_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "quality AS good"
    )
    assert (
        np.mean(
            [r.kept == r.good for r in scored_df.join(held_out_df, "doc_id").collect()]
        )
        >= 0.97
    )
    assert queries.quality_posteriors(spark, sample_dir).count() == docs_df.count()


@pytest.mark.parametrize("good", [[], [1] * 11, [0, None, 1, 0, 1]])
def test_handles_edge_case_rows_and_empty_tables(spark, good):
    df = make_edge_case_documents(spark, "host", "quality", "pages", "weight")
    classifier = fit_classifier(df, labels(spark, good, "quality"))
    predictions = classify_quality(
        df, classifier, F.col("source"), F.col("lang")
    ).collect()
    assert len(predictions) == df.count()
    assert all(0 <= row.quality <= 1 and row.kept is not None for row in predictions)
    assert 0 in good or all(row.kept for row in predictions)
    assert queries.classify_documents(documents(spark, []), classifier).count() == 0


def test_parse_site_extracts_host_and_first_path_segment(spark):
    urls = [
        "https://WWW.Example.org/en/a/b.html?x=1",
        "http://example.org/top",
        "not a url",
        None,
    ]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    actual = [tuple(row) for row in urls_df.select(*parse_site(urls_df.url)).collect()]
    assert actual == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_site_posteriors_match_leave_one_out_regression(spark):
    rng = np.random.default_rng(8)
    hosts = rng.integers(6, size=120)
    paths = rng.integers(3, size=120)
    site_effects = rng.normal(size=6)[hosts] + rng.normal(size=(6, 3))[hosts, paths]
    log_odds = site_effects + rng.normal(size=120)
    rows = zip(range(120), map(str, hosts), map(str, paths), log_odds.tolist())
    pooled_df = apply_site_priors(spark.createDataFrame(list(rows), PAGES_SCHEMA))
    agg_exprs = (
        "count(*) AS pages",
        "sum(text_quality) AS good",
        "sum(pow(text_quality, 2)) AS squares",
    )
    path_stats_df = pooled_df.groupBy(F.col("host").alias("host_key"), "path").agg(
        *map(F.expr, agg_exprs)
    )
    components = estimate_variance_components(path_stats_df)
    actual = pooled_df.orderBy("doc_id").collect()
    assert components.hosts > 0 and components.paths > 0

    same_host = hosts[:, None] == hosts
    host_cov = components.hosts * same_host
    path_cov = host_cov + components.paths * (same_host & (paths[:, None] == paths))
    covariance = path_cov + components.documents * np.eye(120)
    text_quality = 1 / (1 + np.exp(-log_odds))
    for n, row in enumerate(actual):
        others = np.arange(120) != n
        weights = np.linalg.solve(
            covariance[others][:, others], text_quality[others] - components.mean
        )
        expected = [
            components.mean + cov[n, others] @ weights for cov in (host_cov, path_cov)
        ]
        posteriors = row.host_quality, row.path_quality
        assert posteriors == pytest.approx(np.clip(expected, *PRIOR_LIMITS))


def test_classify_pages_strips_markup_and_applies_site_priors_by_url(spark):
    rng = random.Random(9)
    good_flags = [n % 10 > 0 if n < 30 else n % 10 == 0 for n in range(60)]
    texts = [
        (prose if is_good else junk)(rng, 80) + ' <a> & "b"' for is_good in good_flags
    ]
    classifier = fit_classifier(
        documents(spark, texts), labels(spark, map(int, good_flags), "quality")
    )
    template = (
        "<script>x = '</p>'</script><!-- ad --><nav>Home</nav><b>{}</b><footer>cut off"
    )
    rows = [
        (
            n,
            f"https://{'wiki' if n < 30 else 'spam'}.example.org/en/{n}",
            template.format(escaped),
        )
        for n, escaped in enumerate(map(html.escape, texts))
    ]
    rows.append((60, None, None))
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    *page_rows, null_row = (
        queries.classify_pages(pages_df, classifier).orderBy("page_id").collect()
    )
    text_rows = (
        queries.classify_documents(documents(spark, texts), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [r.text_log_odds for r in page_rows] == pytest.approx(
        [r.text_log_odds for r in text_rows]
    )
    assert min(r.host_quality for r in page_rows[:30]) > 0.7
    assert max(r.host_quality for r in page_rows[30:]) < 0.3
    assert null_row.host is None and 0.4 < null_row.host_quality < 0.6
