"""Test training, scoring and Shapley attribution against naive reference implementations."""

import math
import random
from contextlib import closing
from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskgauge.columns import ALL_FEATURES, MARKET_FEATURES, PROBABILITY_COLUMNS
from riskgauge.models import distributed, shapley, store, training
from riskgauge.models.boosting import (
    BinnedRows,
    FitSpec,
    InMemoryRows,
    TreeLevel,
    boost,
)
from riskgauge.models.scoring import compute_loss_curve, predict, predict_per_symbol
from riskgauge.models.trees import BoostingSettings, Node, RiskModel, Tree
from riskgauge.plans import verdicts
from riskgauge.plans.regimes import sentiment_training_frame
from riskgauge.runtime import materialize
from tests.awkward_tables import random_tree
from tests.support import (
    assert_same_rows,
    physical_plan,
    shuffle_keys,
    collect_sorted_tuples,
)

FAST_SETTINGS = BoostingSettings(rounds=3, max_depth=3)


def planted(num_rows: int, seed: int) -> pd.DataFrame:
    """Generate rows with imbalanced labels driven by ``atr_norm`` and, less so, ``volume_z``."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(num_rows, 3)), columns=list(MARKET_FEATURES))
    risk_score = pdf["atr_norm"] + 0.4 * pdf["volume_z"] + rng.normal(0, 0.15, num_rows)
    return pdf.assign(
        risk_label=np.digitize(risk_score, [0, 0.9]).astype("int32"), n=range(num_rows)
    )


@pytest.fixture(scope="module")
def frame(spark):
    return materialize(spark.createDataFrame(planted(3000, seed=1)), "planted")


@pytest.fixture(scope="module")
def model(frame):
    return training.fit_model(frame, settings=FAST_SETTINGS)


def assert_same_trees(actual: RiskModel, expected: RiskModel) -> None:
    nodes = [
        [node for tree in model.trees for node in tree.nodes]
        for model in (actual, expected)
    ]
    for actual_node, expected_node in zip(*nodes, strict=True):
        assert tuple(actual_node) == pytest.approx(tuple(expected_node), abs=1e-12)


def expected_tree_output(nodes, row, known_features, node_index=0) -> float:
    """Return a tree's expected output conditioned on the row's values for ``known_features``."""
    node = nodes[node_index]
    if node.feature is None:
        return node.leaf_value
    children = node.left_node, node.right_node
    if node.feature in known_features:
        return expected_tree_output(
            nodes,
            row,
            known_features,
            children[int(row[node.feature] > node.threshold)],
        )
    weighted_sum = sum(
        nodes[child].train_rows
        * expected_tree_output(nodes, row, known_features, child)
        for child in children
    )
    return weighted_sum / node.train_rows


def brute_force_margins(pdf: pd.DataFrame, settings: BoostingSettings) -> np.ndarray:
    """Compute softmax boosting margins using an exhaustive split search on unbinned rows."""
    x = pdf[list(MARKET_FEATURES)].to_numpy()
    labels = pdf["risk_label"].to_numpy()
    weights = (len(pdf) / (3 * np.bincount(labels)))[labels, None]

    def compute_updates(mask, g, h, depth):
        def score(subset):
            return g[subset].sum() ** 2 / h[subset].sum()

        splits = [
            (mask & (f <= threshold), mask & (f > threshold))
            for f in x.T
            for threshold in np.unique(f)
        ]
        splits = [
            split
            for split in splits
            if min(map(np.sum, split)) >= settings.min_leaf_rows
        ]
        best_split = max(splits, key=lambda split: sum(map(score, split)), default=None)
        if (
            depth == 0
            or best_split is None
            or sum(map(score, best_split)) <= score(mask) + 1e-6
        ):
            return mask * -settings.learning_rate * g[mask].sum() / h[mask].sum()
        return sum(
            compute_updates(child_mask, g, h, depth - 1) for child_mask in best_split
        )

    margins = np.zeros((len(pdf), 3))
    for _ in range(settings.rounds):
        p = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        g, h = weights * (p - np.eye(3)[labels]), weights * 1.5 * p * (1 - p)
        for k in range(3):
            margins[:, k] += compute_updates(
                np.ones(len(pdf), bool), g[:, k], h[:, k], settings.max_depth
            )
    return margins


def test_fit_matches_brute_force_split_search(spark):
    pdf = planted(900, seed=2)
    pdf[list(MARKET_FEATURES)] = (pdf[list(MARKET_FEATURES)] * 2).round().clip(-3, 3)
    df = spark.createDataFrame(pdf)
    scored_pdf = (
        predict(df, training.fit_model(df, settings=FAST_SETTINGS))
        .orderBy("n")
        .toPandas()
    )
    exp_margins = np.exp(brute_force_margins(pdf, FAST_SETTINGS))
    np.testing.assert_allclose(
        scored_pdf[list(PROBABILITY_COLUMNS)],
        exp_margins / exp_margins.sum(axis=1, keepdims=True),
    )


def test_learns_synthetic_signal_within_tree_limits(spark, frame):
    fitted_model = training.fit_model(frame, settings=BoostingSettings(rounds=40))
    holdout_pdf = predict(
        spark.createDataFrame(planted(2000, seed=3)), fitted_model
    ).toPandas()
    assert (holdout_pdf["prediction"] == holdout_pdf["risk_label"]).mean() > 0.85
    for tree in fitted_model.trees:
        leaf_sizes = [node.train_rows for node in tree.nodes if node.feature is None]
        assert (
            len(leaf_sizes) <= 31 and min(leaf_sizes) >= 20 and sum(leaf_sizes) == 3000
        )


def test_max_leaves_is_enforced_when_all_leaves_are_splittable(frame):
    fitted_model = training.fit_model(
        frame, settings=replace(FAST_SETTINGS, max_leaves=5)
    )
    assert {len(tree.nodes) for tree in fitted_model.trees} == {9}


@pytest.mark.parametrize("collected", [0, 2**26])
def test_trees_are_independent_of_partitioning(frame, model, monkeypatch, collected):
    monkeypatch.setattr(distributed, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(distributed, "MAX_ROWS_PER_TASK", 300)
    monkeypatch.setattr(distributed, "MAX_BYTES_TO_COLLECT", collected)
    assert_same_trees(
        training.fit_model(frame.repartition(11), settings=FAST_SETTINGS), model
    )


def test_learns_rare_class_in_narrow_feature_range(spark):
    label_expr = (
        "CASE WHEN id < 5000 THEN 0 WHEN id < 5100 THEN 2 ELSE 1 END AS risk_label"
    )
    df = spark.range(10_000).selectExpr("exp(id / 200) AS x", label_expr)
    scored_df = predict(df, training.fit_model(df, ["x"], FAST_SETTINGS))
    assert scored_df.where("prediction != risk_label").count() < 60


def test_per_symbol_model_matches_standalone_fit(spark, frame, model):
    other_symbol_df = spark.createDataFrame(planted(500, seed=4)).selectExpr(
        "*", "'B' AS symbol"
    )
    combined_df = frame.selectExpr("*", "'A' AS symbol").union(other_symbol_df)
    trees = training.fit_symbol_models(combined_df, settings=FAST_SETTINGS)
    assert_same_trees(store.model_from_trees(trees, "A"), model)


def test_per_symbol_model_never_predicts_absent_class(spark):
    labels = {"one row": [2], "one class": [1] * 60, "two classes": [1, 2] * 4}
    rows = [(symbol, 0.0, 0.0, 0.0, k) for symbol in labels for k in labels[symbol]]
    df = spark.createDataFrame(rows, ["symbol", *MARKET_FEATURES, "risk_label"])
    scored_df = predict_per_symbol(
        df, training.fit_symbol_models(df, settings=FAST_SETTINGS)
    )
    assert scored_df.count() == len(rows)
    predictions = set(collect_sorted_tuples(scored_df, "symbol", "prediction"))
    assert predictions == {("one row", 2), ("one class", 1), ("two classes", 1)}


def test_empty_class_does_not_stop_other_trees_from_splitting(frame):
    fitted_model = training.fit_model(
        frame.where("risk_label < 2"), settings=replace(FAST_SETTINGS, rounds=1)
    )
    assert [len(tree.nodes) > 3 for tree in fitted_model.trees] == [True, True, False]


def test_fit_rejects_invalid_training_data(frame):
    with pytest.raises(ValueError, match="no training rows"):
        training.fit_model(frame.where("false"))
    with pytest.raises(ValueError, match="risk_label must be"):
        training.fit_model(frame.withColumn("risk_label", frame.risk_label + 1))
    with pytest.raises(ValueError, match="lack values of: volume_z"):
        training.fit_model(
            frame.withColumn("volume_z", F.when(frame.n != 9, frame.volume_z))
        )
    with pytest.raises(ValueError, match="news_impact"):
        training.fit_model(frame, ALL_FEATURES)


def test_predict_reports_missing_feature_column(frame, model):
    with pytest.raises(ValueError, match="volume_z"):
        predict(frame.drop("volume_z"), model)


def test_null_or_nan_feature_yields_null_predictions_and_attributions(spark, model):
    rows = [(0.0, 0.0, value) for value in (None, math.nan, 1.0)]
    df = spark.createDataFrame(rows, list(MARKET_FEATURES))
    explained_df = shapley.explain(predict(df, model), model, MARKET_FEATURES)
    *incomplete_rows, complete_row = collect_sorted_tuples(
        explained_df, "prediction", "p_high", "shapley_volume_z", "margin"
    )
    assert incomplete_rows == [(None,) * 4] * 2 and None not in complete_row


def test_value_at_threshold_goes_left_and_ties_pick_lower_class(spark):
    nodes = Node("x", 1.5, 1, 2), Node(leaf_value=0.0), Node(leaf_value=800.0)
    tied_model = RiskModel(("x",), (Tree(1, 1, nodes), Tree(1, 2, nodes)))
    scored_df = predict(spark.createDataFrame([(1.5,), (1.6,)], ["x"]), tied_model)
    assert collect_sorted_tuples(scored_df) == [
        (1.5, 0, 1 / 3, 1 / 3, 1 / 3),
        (1.6, 1, 0, 0.5, 0.5),
    ]


def test_loss_curve_ends_at_final_model_losses(frame, model):
    curve = collect_sorted_tuples(
        compute_loss_curve(frame, model, training=frame.n < 2000)
    )
    scored_pdf = predict(frame, model).toPandas()
    loss = -np.log(
        scored_pdf.apply(
            lambda row: row[PROBABILITY_COLUMNS[int(row["risk_label"])]], axis=1
        )
    )
    is_train = scored_pdf["n"] < 2000
    balanced_loss = loss[is_train].groupby(scored_pdf["risk_label"]).mean().mean()
    assert curve[0] == pytest.approx((0, 2000, 1000, math.log(3), math.log(3)))
    assert curve[3:] == [
        pytest.approx((3, 2000, 1000, balanced_loss, loss[~is_train].mean()))
    ]


def test_attributions_match_hand_computed_values(spark):
    nodes = (
        Node("a", 0.0, 1, 2, None, 100),
        Node(leaf_value=-1.0, train_rows=60),
        Node("b", 0.0, 3, 4, None, 40),
        Node(leaf_value=1.0, train_rows=30),
        Node(leaf_value=3.0, train_rows=10),
    )
    df = spark.createDataFrame([(1.0, 1.0, 5.0)], ["a", "b", "unused"])
    explained_df = shapley.explain(
        df, RiskModel(("a", "b"), (Tree(1, 2, nodes),)), df.columns
    )
    assert collect_sorted_tuples(explained_df)[0][3:] == pytest.approx(
        (1.95, 1.05, 0, 3, 0)
    )


def test_attributions_match_mean_over_all_feature_permutations(spark):
    rng, features = random.Random(5), ALL_FEATURES[3:]
    trees = [
        Tree(n, 2, [Node(*node) for node in random_tree(rng, features, 5)])
        for n in range(3)
    ]
    values = [[rng.uniform(-1, 1) for _ in features] for _ in range(8)]
    df = spark.createDataFrame(values, list(features))
    for row in shapley.explain(
        df, RiskModel(features, tuple(trees)), features
    ).collect():
        expected = dict.fromkeys(features, 0.0)
        for order in permutations(features):
            coalitions = [order[:k] for k in range(len(features) + 1)]
            margins = [
                sum(expected_tree_output(tree.nodes, row, coalition) for tree in trees)
                for coalition in coalitions
            ]
            for name, contribution in zip(order, np.diff(margins)):
                expected[name] += contribution / math.factorial(len(features))
        assert [row[f"shapley_{name}"] for name in features] == pytest.approx(
            list(expected.values())
        )
        assert (row.base_value, row.margin) == pytest.approx((margins[0], margins[-1]))


def test_sampled_importance_is_accurate_and_deterministic(spark, sample_dir):
    training_df = materialize(sentiment_training_frame(spark, sample_dir), "frame")
    saved_model = verdicts.load_risk_model(spark, sample_dir)
    explained_df = shapley.explain(training_df, saved_model, ALL_FEATURES)
    exact_rows = collect_sorted_tuples(
        shapley.feature_importance(explained_df, ALL_FEATURES)
    )
    estimate_df, repartitioned_estimate_df = (
        shapley.estimate_importance(df, saved_model, ALL_FEATURES, sample_rows=6000)
        for df in (training_df, training_df.repartition(3))
    )
    assert_same_rows(estimate_df, repartitioned_estimate_df, tolerance=1e-14)
    max_importance = max(row[2] for row in exact_rows)
    for estimate, exact in zip(
        collect_sorted_tuples(estimate_df), exact_rows, strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert (
            0 < abs(estimate[2] - exact[2]) <= 0.05 * exact[2] + 0.005 * max_importance
        )


def test_model_save_load_round_trip(spark, model, tmp_path):
    store.save_model(spark, model, str(tmp_path))
    assert store.load_model(spark, str(tmp_path)) == model


def test_refits_after_partial_save_or_feature_reorder(spark, frame, model, tmp_path):
    store.save_model(spark, model, str(tmp_path))
    (success_marker,) = tmp_path.glob("*/_SUCCESS")
    success_marker.unlink()
    feature_orders = [MARKET_FEATURES, MARKET_FEATURES, MARKET_FEATURES[::-1]]
    reasons = [
        store.fit_or_load(frame, features, str(tmp_path), FAST_SETTINGS).reason
        for features in feature_orders
    ]
    assert reasons == ["no_model", "cached", "features_changed"]
    assert store.load_model(spark, str(tmp_path)).features == MARKET_FEATURES[::-1]


def test_rows_in_same_leaves_share_margins():
    pdf = planted(20_000, seed=5)
    columns = {name: pdf[name].to_numpy() for name in MARKET_FEATURES}
    bin_edges = dict.fromkeys(MARKET_FEATURES, np.linspace(-2, 2, 50))
    fit_spec = FitSpec(bin_edges, np.ones(3), RiskModel(MARKET_FEATURES, ()))
    binned_rows = BinnedRows.from_values(
        columns, pdf["risk_label"].to_numpy(), fit_spec
    )
    *_, (fitted_model,) = boost(InMemoryRows(binned_rows), [fit_spec], FAST_SETTINGS)
    assert {
        (len(tree.nodes), tree.nodes[0].train_rows) for tree in fitted_model.trees
    } == {(15, 20_000)}
    assert binned_rows.margins.shape[1] < len(pdf) / 10
    np.testing.assert_array_equal(
        binned_rows.margins[:, binned_rows.groups],
        fitted_model.margins(columns, len(pdf)),
    )


def test_blocks_for_multiple_fits_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(distributed, "MAX_ROWS_PER_TASK", 1000)
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS x", "int(id % 3) AS risk_label"
    )
    fit_specs = [
        FitSpec({"x": np.array([500.0])}, np.ones(3), RiskModel(("x",), ()))
    ] * 5
    training_rows = training.prepare_training_rows(df, [F.lit(True)] * 5, ["x"])
    with closing(distributed.DistributedRows(training_rows, fit_specs, 5000)) as data:
        partition_counts_df = data._blocks.groupBy(F.spark_partition_id()).count()
        assert collect_sorted_tuples(partition_counts_df, "count") == [(1,)] * 5


def test_large_histograms_are_shuffled_in_slices_without_explode(spark, monkeypatch):
    monkeypatch.setattr(distributed, "MAX_ROWS_PER_TASK", 2000)
    monkeypatch.setattr(distributed, "MAX_BYTES_TO_COLLECT", 0)
    df = spark.range(6000, numPartitions=3).selectExpr(
        "id % 2000 AS x", "0 AS risk_label"
    )
    original_to_arrow, plans = type(df).toArrow, []
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: plans.append(physical_plan(self)) or original_to_arrow(self),
    )
    fit_spec = FitSpec({"x": np.arange(1999) + 0.5}, np.ones(3), RiskModel(("x",), ()))
    training_rows = training.prepare_training_rows(df, [F.lit(True)], ["x"])
    with closing(distributed.DistributedRows(training_rows, [fit_spec], 6000)) as data:
        (histogram,) = data.histograms([TreeLevel([Tree(1, 0, (Node(),))], [(0, 0)])])
    np.testing.assert_allclose(histogram[:, 0, 0].T, [[-2, 1, 3]] * 2000)
    assert shuffle_keys(plans[0]) == ["start"] and "explode" not in plans[0]
