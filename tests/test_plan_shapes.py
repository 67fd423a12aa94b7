"""Tests for the physical plan properties that determine whether a query scales."""

import re
from datetime import date

import pytest

from riskgauge.columns import OHLCV_COLUMNS
from riskgauge.jobs import market
from riskgauge.models import tone
from riskgauge.operators.bars import clean_bars_between, get_latest_bars
from riskgauge.plans import bars, features, history, news, regimes, sentiment, verdicts
from riskgauge.sources.tables import read_table
from riskgauge.sources.upserts import SeriesTable
from tests.support import (
    physical_plan,
    raw_bar_shuffles,
    shuffle_keys,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "query",
    [
        features.market_features,
        regimes.training_frame,
        regimes.regime_episodes,
        regimes.regime_transitions,
        regimes.label_distribution,
    ],
)
def test_series_queries_shuffle_once_after_dedup_without_python_udfs(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert shuffle_keys(plan) == ["symbol", "symbol, trade_date"]
    assert (
        "partial_max" in plan and "Python" not in plan and "SinglePartition" not in plan
    )


@pytest.mark.parametrize(
    ("query", "passes"), [(features.market_features, 4), (regimes.training_frame, 5)]
)
def test_series_queries_sort_once_and_share_window_operators(
    spark, sample_dir, query, passes
):
    after_last_shuffle = physical_plan(query(spark, sample_dir)).partition("Exchange")[
        0
    ]
    assert after_last_shuffle.count("Sort [") == 1
    assert after_last_shuffle.count("Window [") == passes


def test_skewed_symbol_is_partially_aggregated_and_partitioned_by_date(spark):
    raw_bars_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id AS bar_id",
        "if(id % 3 = 0, 'HOT', string(id DIV 500)) AS symbol",
        "date_add('2020-01-01', int(id % 500)) AS trade_date",
        *(f"double(id) AS {name}" for name in OHLCV_COLUMNS),
        "TIMESTAMP_NTZ '2024-01-01' AS fetched_at",
    )
    latest_df = get_latest_bars(raw_bars_df)
    assert re.search(r"(?s)Exchange.*partial_max", physical_plan(latest_df))
    assert shuffle_keys(physical_plan(latest_df)) == ["symbol, trade_date"]
    hot_key_rows = collect_sorted_tuples(latest_df.filter("symbol = 'HOT'"), "volume")
    assert hot_key_rows == [(bar_id,) for bar_id in range(60_000 - 1500, 60_000, 3)]


def test_unused_indicators_are_not_computed(spark, sample_dir):
    training_plan, labels_plan = (
        physical_plan(query(spark, sample_dir))
        for query in (regimes.training_frame, regimes.risk_labels)
    )
    for function in ("EXP(", "stddev_samp(", "greatest("):
        assert function in training_plan and function not in labels_plan


def test_headline_scoring_reuses_dedup_shuffle(spark, sample_dir):
    plan = physical_plan(sentiment.headline_scores(spark, sample_dir))
    assert (
        shuffle_keys(plan) == ["headline"]
        and "Python" not in plan
        and "source_name" not in plan
    )
    assert plan.count("regexp_extract_all(") == plan.count("aggregate(transform(") == 1


def test_news_join_and_prediction_do_not_reshuffle_market_rows(spark, sample_dir):
    keys = shuffle_keys(physical_plan(verdicts.predict_risk(spark, sample_dir)))
    assert keys == ["symbol", "symbol, trade_date", "news_date", "headline"]


@pytest.mark.parametrize(
    "query",
    [
        news.headline_search,
        regimes.crisis_window_features,
        history.crisis_lead_time,
        news.query_overlap,
    ],
)
def test_plans_have_no_nested_loop_or_cartesian_joins(spark, sample_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian", physical_plan(query(spark, sample_dir))
    )


def test_response_body_is_parsed_once(spark, sample_dir):
    assert (
        physical_plan(news.news_dedup_audit(spark, sample_dir)).count("from_json(") == 1
    )


def test_latest_per_query_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(news.latest_per_query(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = physical_plan(bars.bars_history(spark, sample_dir))
    assert "GreaterThanOrEqual(trade_date,2016-01-01)" in plan


def test_bars_are_deduplicated_before_joining_on_symbol(
    spark, sample_dir, tmp_path, monkeypatch, no_broadcasts
):
    raw_bars_df = read_table(spark, sample_dir, "daily_bars")
    plans = []
    monkeypatch.setattr(
        SeriesTable, "append", lambda _, df: plans.append(physical_plan(df))
    )
    market.get_or_load_bars(
        str(tmp_path), str(tmp_path / "_out"), raw_bars_df, bars.AS_OF_DATE
    )
    plans.append(
        physical_plan(
            clean_bars_between(raw_bars_df, date(2023, 1, 1), date(2024, 1, 1))
        )
    )
    assert [keys for plan in plans for keys in raw_bar_shuffles(plan)] == [
        "symbol, trade_date"
    ] * 3


def test_large_vocabulary_join_does_not_shuffle_headline_text(
    spark, sample_dir, monkeypatch, capsys, no_broadcasts
):
    monkeypatch.setattr(tone, "MAX_INLINE_TERMS", 0)
    sentiment.headline_scores(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(
        r"Input .*: (.*)\nArguments: hashpartitioning\(term", plan
    )
    assert len(shuffle_inputs) == 2 and "headline" not in "".join(shuffle_inputs)


def test_skewed_term_is_excluded_from_join_shuffle(
    spark, sample_dir, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(tone, "MAX_INLINE_TERMS", 0)
    monkeypatch.setattr(tone, "COMMON_TERMS", 1)
    headlines_df = spark.range(300).selectExpr(
        "concat('hot a', id, ' b', id) AS headline"
    )
    model = sentiment.supplied_tone_model(spark, sample_dir)
    plan = physical_plan(tone.score_headlines(headlines_df, model))
    shuffle_subplans = plan.split("Exchange hashpartitioning(term")[1:]
    filters = [re.search("Filter .*", subplan)[0] for subplan in shuffle_subplans]
    assert len(filters) == 2 and all(
        re.search(r"NOT \(.* = hot\)", line) for line in filters
    )
