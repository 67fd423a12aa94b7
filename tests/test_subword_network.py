"""Test the subword network against reference calculations and on synthetic headlines."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from riskgauge.cli import main
from riskgauge.jobs.news import fine_tune_network
from riskgauge.models import subword_network
from riskgauge.models.convolution import (
    NetworkSettings,
    Texts,
    Weights,
    run_adam_steps,
    train_shard,
)
from riskgauge.models.subword_network import (
    Subwords,
    fine_tune,
    load_network,
    save_network,
    train_network,
)
from riskgauge.models.tone import (
    TONE_PROBABILITIES,
    compare_tone_models,
    score_headlines,
)
from riskgauge.models.word_effects import (
    find_daily_sentiment_drivers,
    with_word_effects,
)
from riskgauge.plans import sentiment, sentiment_sql
from riskgauge.sources.saved import read_saved_table
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)

SHARDED_SETTINGS = NetworkSettings(
    shard_rows=300, passes=4, min_steps=120, dropout=0.05, weight_decay=0.1
)
TOKENIZED_TEXTS = Texts(
    np.array([3, 1, 4, 1, 5, 0, 2, 5, 3, 2]), np.array([4, 0, 1, 5])
)


def headlines(spark, count, seed):
    """Generate labelled headlines where "not" flips the tone, so no single word determines it."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        verb = rng.choice(["rising", "falling", "meeting"])
        negated = rng.random() < 0.5
        tone = "positive" if (verb == "rising") != negated else "negative"
        text = (
            f"Firm {rng.randrange(10**4)} is {'not' if negated else 'now'} {verb} today"
        )
        rows.append((text, "neutral" if verb == "meeting" else tone))
    return spark.createDataFrame(rows, "headline string, tone_label string").coalesce(2)


@pytest.fixture(scope="module")
def network(spark):
    return train_network(
        headlines(spark, 900, seed=1), Subwords.from_file(), SHARDED_SETTINGS
    )


@pytest.fixture
def weights():
    template = Weights.initial(6, 5, 3, NetworkSettings(dimensions=3, filters=4))
    return template.shaped(np.random.default_rng(0).normal(size=len(template.flat())))


def test_batched_logits_match_per_text_convolution(weights):
    for text_index, tokens in enumerate(
        np.split(TOKENIZED_TEXTS.tokens, TOKENIZED_TEXTS.starts()[1:])
    ):
        embeddings = weights.subwords[tokens] + weights.positions[: len(tokens)]
        padded = np.pad(embeddings, ((1, 1), (0, 0)))
        max_pooled = np.zeros(4)
        for position in range(len(tokens)):
            conv_output = np.einsum(
                "wd,wdf->f", padded[position : position + 3], weights.filters
            )
            max_pooled = np.maximum(max_pooled, conv_output + weights.filter_bias)
        expected = max_pooled @ weights.output + weights.output_bias
        np.testing.assert_allclose(
            weights.logits(TOKENIZED_TEXTS)[text_index], expected
        )


def test_gradient_matches_finite_differences(weights):
    targets = np.eye(3)[[0, 2, 1, 2]]

    def compute_loss(params):
        logits = weights.shaped(params).logits(TOKENIZED_TEXTS)
        return (
            np.logaddexp.reduce(logits, axis=1) - (logits * targets).sum(axis=1)
        ).mean()

    params = weights.flat()
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in np.eye(len(params)) * 1e-6
    ]
    np.testing.assert_allclose(
        weights.gradient(TOKENIZED_TEXTS, targets).flat(), numerical_gradient, atol=1e-6
    )


def test_dropping_unused_embeddings_does_not_affect_shard_training():
    initial_weights = Weights.initial(40, 5, 3, SHARDED_SETTINGS)
    labels = np.array([0, 2, 1, 2])
    texts = TOKENIZED_TEXTS._replace(tokens=TOKENIZED_TEXTS.tokens * 7 + 1)
    token_ids, shard_weights = train_shard(
        initial_weights, texts, labels, 0, SHARDED_SETTINGS
    )
    full_weights = run_adam_steps(initial_weights, texts, labels, 0, SHARDED_SETTINGS)
    assert list(token_ids) == [0, 1, 8, 15, 22, 29, 36]
    np.testing.assert_allclose(
        shard_weights.flat(),
        full_weights._replace(subwords=full_weights.subwords[token_ids]).flat(),
    )


@pytest.fixture
def short_batches(spark):
    """Reduce the Arrow batch size so that batch boundaries fall inside shards."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_shard_averaging_learns_negation_regardless_of_partitioning(
    spark, network, short_batches, monkeypatch
):
    (report,) = compare_tone_models(
        headlines(spark, 300, seed=2), {"": network}
    ).collect()
    assert report.accuracy > 0.98
    monkeypatch.setattr(subword_network, "_tasks", lambda shards, cores: 2)
    retrained = train_network(
        headlines(spark, 900, seed=1).repartition(5), network.subwords, SHARDED_SETTINGS
    )
    np.testing.assert_allclose(
        retrained.weights.flat(), network.weights.flat(), atol=1e-6
    )


def test_edge_case_texts_are_scored_without_shuffle(spark, network):
    texts = [None, "", "ぜんぜん 😀", "rising " * 500, "rising " * 128 + "not falling"]
    df = spark.createDataFrame(enumerate(texts), "n int, headline string").coalesce(1)
    scored_df = score_headlines(df, network)
    null, empty, unseen, long, truncated = collect_sorted_tuples(
        scored_df, "n", "token_count", *TONE_PROBABILITIES
    )
    assert (
        null[1:] == empty[1:]
        and long[1:] == pytest.approx(truncated[1:])
        and long[1] == 128
    )
    assert [sum(row[2:]) for row in (null, unseen, long)] == pytest.approx([1, 1, 1])
    assert "Exchange" not in physical_plan(scored_df)


def test_loaded_network_maps_classes_by_saved_labels(spark, network, tmp_path):
    save_network(
        spark,
        replace(network, labels=("Positive", "Neutral", "Negative")),
        str(tmp_path),
    )
    df = headlines(spark, 20, seed=3)
    swapped_df = score_headlines(df, load_network(spark, str(tmp_path)))
    expected_df = score_headlines(df, network).selectExpr(
        "headline", "-sentiment_score AS score"
    )
    assert_same_rows(
        swapped_df.selectExpr("headline", "sentiment_score AS score"), expected_df
    )


def test_training_without_valid_labels_gives_uniform_probabilities(spark, network):
    df = headlines(spark, 5, seed=4).selectExpr("headline", "'Positive' AS tone_label")
    scored_df = score_headlines(df, train_network(df, network.subwords))
    assert set(collect_sorted_tuples(scored_df, *TONE_PROBABILITIES)) == {(1 / 3,) * 3}


def test_network_is_at_least_as_accurate_as_naive_bayes_on_holdout(spark, sample_dir):
    report_df = sentiment.tone_model_comparison(
        spark, sample_dir.replace("sf0.01", "sf0.1")
    )
    accuracy = dict(collect_sorted_tuples(report_df, "model_name", "accuracy"))
    assert accuracy["network"] >= max(accuracy["naive_bayes"], 0.8), accuracy


def test_sentiment_job_adds_daily_aggregates_to_each_headline(spark, sample_dir):
    scored_pdf = sentiment.network_sentiment_job(spark, sample_dir).toPandas()
    scores_by_day = scored_pdf.groupby("news_date")["sentiment_score"]
    np.testing.assert_allclose(
        scored_pdf["sent_mean"], scores_by_day.transform("mean"), atol=1e-12
    )
    np.testing.assert_allclose(
        scored_pdf["sent_volatility"],
        scores_by_day.transform("std").fillna(0),
        atol=1e-12,
    )
    expected_ids = run_sql(sentiment_sql.HEADLINE_SCORES, sample_dir)[
        "headline_id"
    ].to_pylist()
    assert sorted(scored_pdf["headline_id"]) == sorted(expected_ids)
    holdout_pdf = scored_pdf[scored_pdf["news_date"] >= date(2025, 1, 1)].dropna()
    argmax_columns = holdout_pdf[list(TONE_PROBABILITIES)].idxmax(axis=1)
    assert (argmax_columns == "p_" + holdout_pdf["tone_label"]).mean() > 0.75


def test_downstream_news_jobs_use_trained_network(spark, awkward_dir, tmp_path):
    dir_options = [
        f"--data={awkward_dir}",
        f"--tone-network={tmp_path}/net",
        f"--output={tmp_path}",
    ]
    main(["train-network", "--end=2021-01-01", *dir_options])
    main(["backfill-signals", *dir_options])
    main(["explain-sentiment", *dir_options])
    assert not read_saved_table(
        spark, f"{tmp_path}/sentiment_drivers", "word string"
    ).isEmpty()
    reference_queries = {
        "daily_sentiment": sentiment_sql.DAILY_SENTIMENT,
        "sentiment_signals": sentiment_sql.ARCHIVE_SENTIMENT_BACKFILL,
    }
    for table_name, sql in reference_queries.items():
        daily_df = read_saved_table(
            spark, f"{tmp_path}/{table_name}", "news_date date, headline_count long"
        )
        assert_same_rows(daily_df, run_sql(sql, awkward_dir).select(daily_df.columns))


def replace_with_unseen_verbs(df):
    """Replace two verbs in the headlines with synonyms that are absent from the training data."""
    headline_expr = "replace(replace(headline, 'rising', 'climbing'), 'falling', 'sinking') AS headline"
    return df.selectExpr(headline_expr, "tone_label")


def add_news_feed_columns(df):
    return df.selectExpr(
        "*",
        "xxhash64(headline) AS headline_id",
        "DATE '2025-03-01' AS news_date",
        "TIMESTAMP_NTZ '2025-03-01 09:00:00' AS published_at",
        "1 AS query_rank",
    )


def test_extending_vocabulary_without_training_preserves_scores(spark, network):
    df = replace_with_unseen_verbs(headlines(spark, 40, seed=5))
    extended_network = fine_tune(network, df, replace(SHARDED_SETTINGS, passes=0))
    assert set(extended_network.vocabulary) > set(network.vocabulary)
    assert_same_rows(
        score_headlines(df, extended_network), score_headlines(df, network)
    )


def test_fine_tuning_learns_new_words_and_saves_only_on_improvement(
    spark, network, tmp_path
):
    model_dir = str(tmp_path)
    start_date = date(2025, 1, 1)
    weights = network.weights
    reversed_weights = weights._replace(
        output=weights.output[:, ::-1], output_bias=weights.output_bias[::-1]
    )
    labels = [label.upper() for label in reversed(network.labels)]
    save_network(
        spark, replace(network, labels=labels, weights=reversed_weights), model_dir
    )
    feed_df = add_news_feed_columns(
        replace_with_unseen_verbs(headlines(spark, 600, seed=6))
    )

    current, updated = fine_tune_network(
        feed_df, start_date, model_dir, replace(SHARDED_SETTINGS, passes=1)
    ).collect()
    assert current.accuracy < 0.8 and updated.accuracy > 0.98
    assert 60 < updated.headline_count < 180 and (current.in_use, updated.in_use) == (
        False,
        True,
    )
    assert len(load_network(spark, model_dir).vocabulary) == updated.subword_count

    saved_paths = sorted(tmp_path.iterdir())
    gradient_ascent_settings = replace(SHARDED_SETTINGS, passes=1, learning_rate=-0.01)
    for report_df in (
        fine_tune_network(feed_df, start_date, model_dir, gradient_ascent_settings),
        fine_tune_network(feed_df, date(2026, 1, 1), model_dir),
    ):
        assert collect_sorted_tuples(report_df, "model_name", "in_use") == [
            ("current", True),
            ("updated", False),
        ]
    assert sorted(tmp_path.iterdir()) == saved_paths


def test_token_effects_match_logit_gradient_with_respect_to_embedding_scale(weights):
    tokens = np.array([3, 1, 4, 5])
    direction = np.array([-1.0, 0.0, 1.0])
    texts = Texts(tokens, np.array([0, len(tokens)]))
    base_weights = weights._replace(
        positions=0 * weights.positions, filter_bias=0 * weights.filter_bias
    )

    def compute_log_odds(token, epsilon):
        scale_factors = (
            1 + epsilon * (np.arange(len(base_weights.subwords)) == token)[:, None]
        )
        return (
            base_weights._replace(
                subwords=base_weights.subwords * scale_factors
            ).logits(texts)[1]
            @ direction
        )

    numerical_gradient = [
        (compute_log_odds(token, 1e-6) - compute_log_odds(token, 0)) / 1e-6
        for token in tokens
    ]
    np.testing.assert_allclose(
        base_weights.token_effects(texts, direction), numerical_gradient, atol=1e-6
    )


def test_word_effects_sum_to_predicted_log_odds(spark, network):
    edge_case_texts = [
        None,
        "",
        " \t",
        "ぜんぜん 😀",
        "Rising, RISING!",
        "rising " * 128 + "not falling",
    ]
    regular_texts = [f"Firm {n} is now falling today" for n in range(600)]
    df = spark.createDataFrame(
        enumerate(edge_case_texts + regular_texts), "n int, headline string"
    ).coalesce(1)
    relabelled_network = replace(network, labels=("Positive", "Neutral", "Negative"))
    explained_df = with_word_effects(
        score_headlines(df, relabelled_network), relabelled_network
    )
    assert "Exchange" not in physical_plan(explained_df)
    rows = sorted(explained_df.collect())
    for row in rows:
        log_odds = row.base_lean + sum(effect for _, effect in row.word_effects)
        assert log_odds == pytest.approx(
            np.log(row.p_positive / row.p_negative), abs=1e-9
        )
    words = [
        [word for word, _ in row.word_effects] for row in rows[: len(edge_case_texts)]
    ]
    assert words == [[], [], [], ["ぜんぜん", "😀"], ["rising", ",", "!"], ["rising"]]


def test_daily_sentiment_drivers_match_pandas(spark, network):
    date_expr = (
        "date_add(DATE '2025-03-01', int(pmod(xxhash64(headline), 3))) AS news_date"
    )
    df = headlines(spark, 90, seed=7).selectExpr(
        "headline", date_expr, "'taken' AS word"
    )
    explained_df = with_word_effects(df.drop("word"), network)
    effects_pdf = explained_df.selectExpr(
        "news_date", "inline(word_effects)"
    ).toPandas()
    headline_counts = dict(df.groupBy("news_date").count().collect())
    expected = []
    for news_date, group in effects_pdf.groupby("news_date"):
        word_stats = group.groupby("word")["effect"].agg(["size", "sum"])
        for direction, sign in (("negative", -1), ("positive", 1)):
            top_words = (
                (sign * word_stats["sum"]).loc[lambda sums: sums > 0].nlargest(2)
            )
            expected += [
                (
                    news_date,
                    direction,
                    rank,
                    word,
                    word_stats["size"][word],
                    mean_effect,
                )
                for rank, (word, total) in enumerate(top_words.items(), 1)
                for mean_effect in [
                    pytest.approx(sign * total / headline_counts[news_date])
                ]
            ]
    assert (
        collect_sorted_tuples(find_daily_sentiment_drivers(df, network, 2)) == expected
        and len(expected) > 6
    )
    assert find_daily_sentiment_drivers(df.where("headline = ''"), network).isEmpty()


def test_driver_directions_agree_with_supplied_tone_model(spark, sample_dir):
    drivers_df = sentiment.sentiment_drivers(spark, sample_dir).where("word_rank = 1")
    supplied_model = sentiment.supplied_tone_model(spark, sample_dir)
    scored_pdf = score_headlines(
        drivers_df.withColumnRenamed("word", "headline"), supplied_model
    ).toPandas()
    polarized_pdf = scored_pdf[scored_pdf["sentiment_score"].abs() > 0.3]
    assert len(polarized_pdf) > len(scored_pdf) / 4
    assert (
        (polarized_pdf["sentiment_score"] > 0)
        == (polarized_pdf["direction"] == "positive")
    ).mean() > 0.9
