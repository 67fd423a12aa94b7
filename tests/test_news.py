from datetime import date, datetime

import numpy as np
import pytest

from riskgauge.models import tone
from riskgauge.models.network import load_network
from riskgauge.operators import headlines, responses, search, sentiment
from riskgauge.plans import news, news_sql, sentiment_sql
from riskgauge.plans.sentiment import (
    headline_scores,
    headline_tone_classifier,
    pretrained_headline_scores,
)
from riskgauge.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_sql,
    collect_sorted_tuples,
)
from tests.toy_network import write_toy_model


def texts(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "headline string")


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        (["Neutral", "Positive", "Negative"], [-0.680479, 0, 0.680479]),
        (["LABEL_0", "LABEL_1", "LABEL_2"], [0.680479, 0, 0]),
    ],
)
def test_tone_labels_resolve_by_name_with_positional_fallback(spark, labels, scores):
    vocab_df = create_input_df(
        spark, "tone_vocab", [("up", 0.0, 2.0, 0.0), ("down", 0.0, 0.0, 2.0)]
    )
    model = tone.VocabularyModel(vocab_df, labels)
    scored_df = tone.score_headlines(texts(spark, "DOWN", "flat", "up!"), model)
    actual = [
        score
        for _, score in collect_sorted_tuples(scored_df, "headline", "sentiment_score")
    ]
    assert actual == pytest.approx(scores, abs=1e-6)


@pytest.mark.parametrize("inline_terms", [0, 10])
def test_scoring_keeps_every_row(spark, monkeypatch, inline_terms):
    monkeypatch.setattr(tone, "MAX_INLINE_TERMS", inline_terms)
    vocab_df = create_input_df(
        spark, "tone_vocab", [("up", 0.0, 0.0, 1.0), ("it's", 9.0, 0.0, 0.0)]
    )
    headlines_df = texts(spark, "Up, it's up", "Up, it's up", "flat", "", None)
    scored_df = tone.score_headlines(
        headlines_df, tone.VocabularyModel(vocab_df, tone.TONES)
    )
    expected = [(0, 0), (0, 0), (1, 0), *[(4, pytest.approx(0.680479))] * 2]
    assert (
        collect_sorted_tuples(scored_df, "token_count", "sentiment_score") == expected
    )


@pytest.mark.parametrize("common_terms", [0, 5, 1000])
def test_vocabulary_join_scores_match_sql(
    spark, awkward_dir, monkeypatch, common_terms
):
    monkeypatch.setattr(tone, "MAX_INLINE_TERMS", 0)
    monkeypatch.setattr(tone, "COMMON_TERMS", common_terms)
    expected = run_sql(sentiment_sql.HEADLINE_SCORES, awkward_dir)
    assert_same_rows(headline_scores(spark, awkward_dir), expected)


def test_exported_network_scores_match_sql(spark, awkward_dir):
    scores_df = pretrained_headline_scores(
        spark, awkward_dir, write_toy_model(spark, awkward_dir)
    )
    assert_same_rows(scores_df, run_sql(sentiment_sql.HEADLINE_SCORES, awkward_dir))


def test_dedup_rejects_missing_headline_column(spark):
    with pytest.raises(ValueError, match="lacks required columns: headline"):
        headlines.dedup_headlines(
            spark.createDataFrame([], "news_date date, title string")
        )


def test_sentiment_signals_match_hand_computed_values(spark):
    daily_rows = [
        (date(2024, 1, 1), 0.5, 0.2, 4),
        (date(2024, 1, 30), -0.4, 0.0, 1),
        (date(2024, 1, 31), 0.0, 1.0, 9),
    ]
    rows = collect_sorted_tuples(
        sentiment.add_sentiment_signals(
            spark.createDataFrame(daily_rows, sentiment.DAILY_SCHEMA)
        )
    )
    assert rows[0][4:] == pytest.approx([0.5 * np.log(5), 0.4, 0, 0.5, 1])
    assert rows[1][4:] == pytest.approx(
        [-0.4 * np.log(2), 0, 0.4 * np.log(2), -0.1, 0.4]
    )
    assert rows[2][4:] == pytest.approx([0, 3, 0, -0.075 / 1.75, 1.8])


def test_response_parsing_accepts_only_strict_json(spark):
    # Synthetic response bodies, deliberately malformed.
    suffixes = [
        "NaN}",
        "01}",
        '"\\x"}',
        '"a\tb"}',
        "[1,]}",
        "1,}",
        "1}]}",
        "1} // done",
    ]
    suffixes += [
        "1},{}]}",
        "1}, null]} <html>",
        '1}, {"status": "ok"}]}',
        '1}], "bodies": [{}, {}',
    ]
    bodies = ['{"status": "ok", "n": ' + suffix for suffix in ["1}", *suffixes]]
    rows = [
        (n, 1, "oil", 1, datetime(2024, 1, 1), body) for n, body in enumerate(bodies)
    ]
    parsed_df = responses.parse_responses(
        create_input_df(spark, "news_responses", rows)
    )
    failures = collect_sorted_tuples(
        responses.failed_responses(parsed_df), "response_id", "reason"
    )
    assert failures == [(n, "body is not a JSON object") for n in range(1, len(bodies))]


def test_search_results_are_unchanged_above_inline_query_limit(spark, awkward_dir):
    articles_df = read_table(spark, awkward_dir, "articles")
    catch_all_df = create_input_df(spark, "news_queries", [("", 9, "macro")])
    queries_df = read_table(spark, awkward_dir, "news_queries").union(catch_all_df)
    matches_df = search.search_articles(articles_df, queries_df, max_inline_queries=2)
    assert_same_rows(matches_df, search.search_articles(articles_df, queries_df))


def test_search_respects_as_of_date_and_lookback(spark, awkward_dir):
    matches_df = news.headline_search(
        spark, awkward_dir, as_of=date(2025, 12, 22), days_back=1
    )
    assert {
        timestamp.day
        for (timestamp,) in collect_sorted_tuples(matches_df, "published_at")
    } == {21, 22}


def test_feed_positions_are_sequential_across_partitions_with_skewed_dates(spark):
    feed_df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS headline_id",
        "date_add('2024-01-01', int(greatest(id % 9, 5))) AS news_date",
    )
    numbered_pdf = headlines.with_feed_position(feed_df).toPandas()
    sorted_pdf = numbered_pdf.sort_values(
        ["news_date", "headline_id"], ascending=[False, True]
    )
    assert list(sorted_pdf["feed_position"]) == list(range(1, 60_001))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = (
        run_sql(f"{news_sql.EXACT_DISTINCT_HEADLINES} ORDER BY ALL", data_dir)
        .to_pandas()
        .values
    )
    estimates = collect_sorted_tuples(news.approx_distinct_headlines(spark, data_dir))
    assert [row[:3] for row in estimates] == [tuple(row[:3]) for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        list(exact[:, 3]), rel=0.05, abs=2
    )


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    feed_df = spark.range(900_000).selectExpr(
        "'oil' AS sector_tag",
        "string(id % 300000) AS headline",
        "add_months('2024-01-01', int(id DIV 450000)) AS news_date",
    )
    estimates = [
        row[3]
        for row in collect_sorted_tuples(headlines.estimate_distinct_headlines(feed_df))
    ]
    assert estimates == pytest.approx([300_000] * 3, rel=0.05)


def test_tone_classifier_is_accurate_on_holdout_headlines(spark, sample_dir):
    scored_pdf = headline_tone_classifier(spark, sample_dir).toPandas()
    holdout_sql = f"SELECT headline_id FROM ({news_sql.DEDUP_HEADLINES}) WHERE year(news_date) >= 2025"
    assert sorted(scored_pdf["headline_id"]) == sorted(
        run_sql(holdout_sql, sample_dir)[0].to_pylist()
    )
    np.testing.assert_allclose(
        scored_pdf[["p_negative", "p_neutral", "p_positive"]].sum(axis=1), 1
    )
    labelled_pdf = scored_pdf.dropna()
    assert (labelled_pdf["predicted_tone"] == labelled_pdf["tone_label"]).mean() > 0.75


def test_fitted_tone_model_round_trips_and_does_not_truncate_text(spark, tmp_path):
    examples = [("Soar", "positive"), ("sink", "negative"), ("hold", "neutral")]
    examples.append(("soar", "Negative"))
    fitted_model = tone.fit_tone_model(
        spark.createDataFrame(examples, ["headline", "tone_label"])
    )
    tone.save_tone_model(fitted_model, str(tmp_path))
    loaded_model = tone.load_tone_model(spark, str(tmp_path))
    scored_df = tone.score_headlines(
        texts(spark, "a " * 500 + "soar", "unseen"), loaded_model
    )
    assert loaded_model.labels == tone.TONES
    assert [
        p for _, p in collect_sorted_tuples(scored_df, "headline", "p_positive")
    ] == pytest.approx([0.6, 1 / 3])


def test_batch_inference_truncates_pads_and_preserves_input_order(
    tmp_path, monkeypatch
):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    batch_shapes = []

    class FakeInferenceSession:
        """Fake ONNX session where logit k is the number of unmasked tokens with id k."""

        name = "input_ids"

        def __init__(self, *args):
            self.mask = type("Input", (), {"name": "attention_mask"})

        def get_inputs(self):
            return [self, self.mask]

        def run(self, outputs, feed):
            batch_shapes.append(feed["input_ids"].shape)
            return [
                (np.eye(3)[feed["input_ids"]] * feed["attention_mask"][..., None]).sum(
                    axis=1
                )
            ]

    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "up": 1, "down": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").touch()
    monkeypatch.setattr(onnxruntime, "InferenceSession", FakeInferenceSession)

    infer = load_network(tmp_path.as_uri(), max_tokens=4, batch_size=2)
    result = infer(np.array(["up " * 9, "down", "odd up"], object))
    assert batch_shapes == [(2, 2), (1, 4)]
    assert {name: list(values) for name, values in result.items()} == {
        "token_count": [4, 1, 2],
        "logit_0": [0, 0, 1],
        "logit_1": [4, 0, 1],
        "logit_2": [0, 1, 0],
    }
