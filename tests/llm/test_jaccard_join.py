import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskgauge.llm import bounded, pigeonhole, queries, queries_sql
from riskgauge.llm.components import connected_components
from riskgauge.llm.jaccard_join import (
    SimilarPairs,
    near_duplicate_groups,
    find_similar_pairs,
)
from riskgauge.llm.parity_sketch import (
    SimilaritySettings,
    build_bit_sketches,
    build_block_sketches,
    hamming_distances,
)
from riskgauge.llm.words import build_shingle_sets
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lower,
    make_edge_case_documents,
    prose,
    run_corpus_sql,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def shingle_set(text, width=5):
    words = tokenize_words(lower(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, similarity=SimilaritySettings()):
    """Return shingle sets, edges with intersection and union sizes, and each text's component."""
    sets = [shingle_set(text, similarity.width) for text in texts]
    edges = [
        (left, right, len(a & b), len(a | b))
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    component = np.arange(len(texts))
    for left, right, _, _ in edges:
        low, high = sorted(component[[left, right]])
        component[component == high] = low
    return sets, edges, [(n, len(sets[n]), component[n]) for n in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    """Texts with near-threshold clusters, a long chain, a shared passage and pairs across size bands."""
    rng = random.Random(8)
    base = prose(rng, 150)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *[base] * 20,
        base.upper(),
        *(replace_random_words(rng, base, n % 6) for n in range(90)),
    ]
    texts += [f"{passage} {prose(rng, rng.randint(1, 60))}" for _ in range(60)]
    for size in (1, 3, 4, 12, 15, 16, 48, 63, 64, 192, 255, 256, 999):
        words = [f"s{size}w{n}" for n in range(size * 4 // 3 + 5)]
        texts += [" ".join(words[:end]) for end in (size + 4, -1, None)]
    rng.shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_groups_match_brute_force_with_forced_splitting_and_salting(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(pigeonhole, "BLOCKS_PER_GROUP", 100)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", -1)
    groups_df = near_duplicate_groups(documents(spark, texts), part_shingles=8_000)
    assert collect_sorted_tuples(groups_df) == brute_force_jaccard_join(texts)[2]


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(percent=60, width=2)]
)
def test_pairs_and_members_cover_all_edges(spark, texts, similarity):
    sets, edges, _ = brute_force_jaccard_join(texts, similarity)
    result = find_similar_pairs(
        documents(spark, texts), similarity, part_shingles=20_000
    )
    members_df, pairs_df = result
    representatives = [sets.index(shingles) for shingles in sets]
    assert collect_sorted_tuples(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_tuples(pairs_df) == [
        edge for edge in edges if {*edge[:2]} <= {*representatives}
    ]
    degrees = np.bincount(
        [node for edge in edges for node in edge[:2]], minlength=len(texts)
    )
    assert collect_sorted_tuples(result.link_counts(), "doc_id", "n_links") == list(
        enumerate(degrees)
    )


def test_link_count_is_zero_for_empty_texts_and_null_ids(spark):
    rows = [(None, 3, None), *[(1, 0, 1)] * 2, *[(2, 4, 2)] * 2, (3, 5, 3)]
    members_df = spark.createDataFrame(
        rows, "doc_id bigint, n_shingles bigint, representative bigint"
    )
    result = SimilarPairs(
        members_df, spark.createDataFrame([(2, 3)], ["left_id", "right_id"])
    )
    expected = [(None, 0), (1, 0), (1, 0), (2, 2), (2, 2), (3, 2)]
    assert collect_sorted_tuples(result.link_counts(), "doc_id", "n_links") == expected


def test_finds_similar_sets_with_no_matching_non_empty_block(spark):
    similarity = SimilaritySettings(width=1)
    words = [f"w{n}" for n in range(3000)]
    blocks = build_shingle_sets(pa.array(words), 1)[0] >> 56
    same_block = [word for word, block in zip(words, blocks) if block == blocks[0]]
    texts = [" ".join(same_block[:3]), " ".join(same_block[:4])]
    assert (
        len(
            set(
                build_block_sketches(
                    *build_shingle_sets(pa.array(texts), 1), similarity
                ).keys
            )
        )
        == 2
    )
    assert collect_sorted_tuples(
        find_similar_pairs(documents(spark, texts), similarity).pairs
    ) == [(0, 1, 3, 4)]


def test_hamming_distance_is_lower_bound_on_symmetric_difference(texts):
    sets = [shingle_set(text) for text in texts]
    sketches = build_bit_sketches(*build_shingle_sets(pa.array(texts), 5))
    distances = np.array(
        [hamming_distances(sketches, sketch) for sketch in sketches[:40]]
    )
    differences = np.array(
        [[len(left ^ right) for right in sets] for left in sets[:40]]
    )
    assert (
        distances <= differences
    ).all() and distances.sum() > 0.6 * differences.sum()


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "component_id", "key", "circle")
    with_null_id_df = documents(spark, ["one"], ids=[None]).unionByName(
        docs_df, allowMissingColumns=True
    )
    expected = [
        (doc_id, len(shingle_set(text)), 4 if doc_id == 5 else doc_id)
        for doc_id, text in collect_sorted_tuples(with_null_id_df, "doc_id", "text")
    ]
    assert collect_sorted_tuples(near_duplicate_groups(with_null_id_df)) == expected
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark, tmp_path):
    path = random.Random(9).sample(range(-20, 100), 120)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(200, 300)), (500, 500)]
    components_df = connected_components(
        spark.createDataFrame(edges, ["left_id", "right_id"]), tmp_path
    )
    expected = [(n, -20) for n in range(-19, 100)] + [
        (n, 200) for n in [*range(201, 300), 999]
    ]
    assert collect_sorted_tuples(components_df) == expected
