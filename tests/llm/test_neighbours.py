import math

import numpy as np
import pytest

from riskgauge.llm import neighbours, queries
from riskgauge.llm.cells import CellRouter, fit_centroids
from riskgauge.llm.neighbours import (
    RoutingSettings,
    build_index,
    nearest_neighbours,
    search_index,
)
from riskgauge.runtime import materialize
from tests.support import collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        order = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id]
        yield from (
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(order[:k], 1)
        )


def recall(actual, expected):
    """Return the fraction of true nearest neighbours retrieved with their exact score."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    result_sets = [
        {(query_id, *match) for query_id, _, *match in rows}
        for rows in (actual, expected)
    ]
    return len(result_sets[0] & result_sets[1]) / len(expected)


def test_query_has_high_recall_against_brute_force(spark, sample_dir):
    embeddings_df = queries.read_corpus_table(spark, sample_dir, "embeddings")
    vectors = dict(collect_sorted_tuples(embeddings_df, "vec_id", "embedding"))
    expected = list(brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20))
    assert (
        recall(
            collect_sorted_tuples(queries.nearest_embeddings(spark, sample_dir)),
            expected,
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "kind", ["unit", "any length", "a third equal", "a third nearly equal"]
)
def test_recall_across_multiple_shards_and_query_blocks(spark, kind):
    rng = np.random.default_rng(16)
    matrix = rng.standard_normal((4500, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if kind == "any length":
        matrix *= rng.lognormal(0, 1, (4500, 1))
    elif kind != "unit":
        matrix[::3] = matrix[0] + matrix[::3] * 1e-3 * ("nearly" in kind)
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    index_df = materialize(build_index(vectors_df, shard_rows=1500), "index")
    assert sorted(
        n for (ids,) in collect_sorted_tuples(index_df, "vec_ids") for n in ids
    ) == list(vectors)
    shard_sizes_df = (
        index_df.selectExpr("shard", "size(vec_ids) AS rows")
        .groupBy("shard")
        .sum("rows")
    )
    assert max(size for _, size in collect_sorted_tuples(shard_sizes_df)) <= 1.5 * 1500
    result_df = search_index(
        index_df, vectors_df.filter("vec_id % 50 = 0"), 20, block_queries=40
    )
    assert (
        recall(
            collect_sorted_tuples(result_df),
            list(brute_force_knn(vectors, range(0, 4500, 50), 20)),
        )
        >= 0.9
    )


def test_shards_respect_memory_limit_for_low_dimensional_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_GROUP_NUMBERS", 100 * neighbours.NODE_NUMBERS)
    vectors = dict(
        enumerate(np.random.default_rng(3).standard_normal((500, 2)).tolist())
    )
    vectors_df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    index_df = materialize(build_index(vectors_df), "index")
    assert index_df.select("shard").distinct().count() == 5
    assert collect_sorted_tuples(search_index(index_df, vectors_df, 20)) == list(
        brute_force_knn(vectors, vectors, 20)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {
        0: [1.0, 0.0],
        7: [2.0, 1.0],
        3: [2.0, 1.0],
        5: [2.0, -4.0],
        9: [-1e-30, 0.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    extra_rows = [
        (None, [5.0, 5.0]),
        (7, [2.0, 1.0]),
        (30, [1.0, 1.0, 1.0]),
        *enumerate(invalid, 20),
    ]
    vectors_df = spark.createDataFrame([*valid.items(), *extra_rows], EMBEDDINGS_SCHEMA)
    vectors_df = vectors_df.selectExpr(
        "*", "'a' AS vector", "'b' AS shard", "'c' AS score", "'d' AS dims"
    )
    for k, shard_rows in [(20, 100), (1, 2)]:
        result_df = nearest_neighbours(vectors_df, vectors_df, k, shard_rows=shard_rows)
        assert collect_sorted_tuples(result_df) == list(
            brute_force_knn(valid, sorted(valid), k)
        )
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 3).count() == 0
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 3).count() == 0


@pytest.fixture
def probes(monkeypatch):
    """Record (cells probed per vector, total cells) for each router passed to `with_cells`."""
    calls, with_cells = [], neighbours.with_cells

    def with_cells_spy(df, routers):
        calls.extend((router.probes, len(router.cells)) for router in routers.values())
        return with_cells(df, routers)

    monkeypatch.setattr(neighbours, "with_cells", with_cells_spy)
    return calls


@pytest.mark.parametrize("clustered", [True, False])
def test_probe_count_adapts_to_vector_distribution(spark, probes, clustered):
    rng = np.random.default_rng(17)
    centers = rng.standard_normal((40, 24))[rng.integers(40, size=4000)]
    matrix = 4 * clustered * centers + rng.standard_normal((4000, 24))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA).coalesce(2)
    query_df = vectors_df.filter("vec_id % 5 = 0")
    routing = RoutingSettings(trial_queries=100)
    result_df = nearest_neighbours(
        vectors_df, query_df, 20, shard_rows=250, routing=routing
    )
    assert (
        recall(
            collect_sorted_tuples(result_df),
            list(brute_force_knn(vectors, range(0, 4000, 5), 20)),
        )
        >= 0.95
    )
    n_probes, n_cells = probes[-1]
    assert n_probes <= n_cells / 4 if clustered else n_cells / 2 < n_probes < n_cells


def test_router_probes_cells_until_min_rows_is_reached():
    centroids = np.array([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]])
    router = CellRouter(
        np.array([0, 2, 5]), centroids, np.array([3, 30, 30]), min_rows=21
    )
    query_indices, cells = router.visits(np.array([[1e300, 1e299], [-1e-300, 0.0]]))
    assert list(zip(query_indices, cells)) == [(0, 0), (0, 2), (1, 5)]


@pytest.mark.parametrize("sample", [[], [[2.0, 0.0]] * 9, [[1.0, 1.0], [-1.0, -1.0]]])
@pytest.mark.parametrize("count", [1, 4])
def test_centroids_are_unit_vectors_for_degenerate_samples(sample, count):
    centroids = fit_centroids(np.reshape(sample, (-1, 2)), count)
    assert 1 <= len(centroids) <= count
    assert np.linalg.norm(centroids, axis=1) == pytest.approx(1)
