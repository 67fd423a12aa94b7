"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are clustered into cells by direction. Each cell is hash-partitioned by id into shards of
bounded size, so even a large group of identical vectors is distributed evenly. The index is a plain
table with one row per graph node. Blocks of queries probe the shards of their nearest cells, and
the per-shard results are merged. Each search calibrates the number of probes on a sample of queries
that probe every cell: clustered data needs only a few cells, while unclustered data needs most.

A vector is excluded if it is null, empty or all zeros, contains a null or non-finite value, or has
no id. Vectors of different dimensions are never compared. Duplicate ids are deduplicated by keeping
the greatest vector.
"""

import math
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskgauge.llm.arrays import (
    mix_hash64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from riskgauge.llm.batches import (
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
)
from riskgauge.llm.cells import CellRouter, fit_centroids, with_cells
from riskgauge.llm.small_world import Graph, HnswSettings, assign_levels
from riskgauge.runtime import (
    collect_bounded,
    materialize,
    create_small_dataframe,
    create_temp_dir,
    temporary_table,
)

# Caps a shard's vectors at 64 MB, and likewise a block's queries and its results.
MAX_GROUP_NUMBERS = 2**23
MAX_VECTOR_LENGTHS = 1000
# Approximate number of values a node needs for edges and visited flags, regardless of dimension.
NODE_NUMBERS = 64
MAX_CELLS = 4096
SAMPLE_ROWS_PER_CELL = 32

INDEX_SCHEMA = (
    "dims int, cell int, shard int, node int, vec_ids array<bigint>, vector array<double>,"
    " neighbours array<int>, centroid array<double>"
)
_ANSWERS = pa.schema(
    {
        "query_id": "int64",
        "vec_id": "int64",
        "score": "double",
        "dims": "int32",
        "probe": "int32",
    }
)
_RESULT = ["query_id", "rank", "vec_id", "score"]
_CELL = ["dims", "cell"]
_SHARDS = "dims int, cell int, first_shard int, shards int"


@dataclass(frozen=True)
class RoutingSettings:
    """Controls which cells a query probes.

    About ``trial_queries`` queries per vector dimension probe every cell. The rest probe only as
    many of their nearest cells as were needed to find the fraction ``coverage`` of the trial
    results. A coverage of 1 routes every query to every cell.
    """

    coverage: float = 0.98
    trial_queries: int = 512


def compute_group_size(rows: int, values_per_row: int) -> int:
    """Return the number of rows per shard or query block for a table of the given size.

    Each shard is replicated to every block and each block to every shard, but each shard-block pair
    runs as a single task. To balance shuffle volume and parallelism, both the number of groups and
    their size grow with the square root of the row count, until the size hits the memory limit.
    """
    return max(1, min(40 * math.isqrt(rows), MAX_GROUP_NUMBERS // values_per_row))


def build_index(
    embeddings: DataFrame,
    settings: HnswSettings = HnswSettings(),
    shard_rows: int | None = None,
) -> DataFrame:
    """Index each valid ``embedding`` by ``vec_id``, returning rows of ``INDEX_SCHEMA``.

    Identical vectors in a shard share a node. ``neighbours`` concatenates the node's adjacency
    lists from the bottom layer up, and each shard's first node stores its cell's ``centroid``.
    Shards have about ``shard_rows`` rows (default: :func:`compute_group_size`), or up to 50% more.
    Centroids are fitted on ``SAMPLE_ROWS_PER_CELL`` vectors per cell, with at most
    ``MAX_GROUP_NUMBERS`` values in total. Materialize the result before searching it.
    """
    vectors = _select_valid_vectors(embeddings)
    counts = _count_by_dims(vectors)
    shard_sizes = {
        d: shard_rows or compute_group_size(n, max(d, NODE_NUMBERS))
        for d, n in counts.items()
    }
    routers = {
        d: _fit_cells(vectors, d, n, shard_sizes[d], len(counts))
        for d, n in counts.items()
    }

    def build_shard(rows: pa.Table) -> pa.Table:
        rows, dims = rows.sort_by("vec_id"), rows["dims"][0].as_py()
        ids = rows["vec_id"].to_numpy()
        vectors, first_indices, row_to_node = np.unique(
            list_array_to_matrix(rows["vector"], dims),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        hashes = mix_hash64(mix_hash64(ids[first_indices]) + 1)
        order = np.argsort(hashes)
        graph = Graph.build(
            vectors[order], assign_levels(hashes[order], settings.degree), settings
        )
        ids_by_node = to_list_array(
            ids[np.argsort(row_to_node, kind="stable")],
            sizes_to_offsets(np.bincount(row_to_node)),
        )
        centroid = routers[dims].centroids[rows["cell"][0].as_py()]
        return pa.table(
            {
                "dims": rows["dims"][: len(order)],
                "cell": rows["cell"][: len(order)],
                "shard": rows["shard"][: len(order)],
                "node": np.arange(len(order), dtype=np.int32),
                "vec_ids": ids_by_node.take(order),
                "vector": matrix_to_list_array(graph.vectors),
                "neighbours": _flatten_layers(graph.layers),
                "centroid": [centroid, *[None] * (len(order) - 1)],
            }
        )

    def assign_nearest_cell(rows: DataFrame) -> DataFrame:
        return (
            with_cells(rows, routers)
            .withColumn("cell", F.col("cells")[0])
            .drop("cells")
        )

    cell_counts = _count_by_cell(assign_nearest_cell(vectors))
    layout = []
    for dims, router in routers.items():
        cells = range(len(router.centroids))
        shard_counts = [
            max(1, round(cell_counts.get((dims, cell), 0) / shard_sizes[dims]))
            for cell in cells
        ]
        layout += (
            (dims, *entry)
            for entry in zip(
                cells, sizes_to_offsets(shard_counts).tolist(), shard_counts
            )
        )
    layout = F.broadcast(
        create_small_dataframe(embeddings.sparkSession, layout, _SHARDS)
    )
    shard = F.col("first_shard") + F.pmod(F.hash("vec_id"), "shards")
    sharded = (
        assign_nearest_cell(_deduplicate_vectors(vectors))
        .join(layout, _CELL)
        .withColumn("shard", shard)
    )
    return sharded.groupBy("dims", "shard").applyInArrow(build_shard, INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: HnswSettings = HnswSettings(),
    block_queries: int | None = None,
    routing: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``settings`` must use the same degree as the index. A query never matches its own ``vec_id``,
    and gets fewer than ``k`` results only if the index has no more. The score is the inner product,
    summed sequentially in double precision, and ties go to the smaller id. Queries routed to a cell
    are split into blocks of about ``block_queries`` (default: :func:`compute_group_size`).
    """
    routers, shards = _read_cells(index)
    with create_temp_dir(index.sparkSession, "neighbour-search") as temp_dir:

        def search(
            name: str, query_subset: DataFrame, routers: dict[int, CellRouter]
        ) -> DataFrame:
            routed = materialize(with_cells(query_subset, routers), name, temp_dir)
            probes = routed.select(
                *query_subset.columns, F.posexplode("cells").alias("probe", "cell")
            )
            return _search_cells(index, probes, shards, k, settings, block_queries)

        queries = materialize(
            _deduplicate_vectors(_select_valid_vectors(queries)), "queries", temp_dir
        )
        counts = _count_by_dims(queries)
        if (
            routing.coverage >= 1
            or max(counts.values(), default=0) <= routing.trial_queries
        ):
            return materialize(
                search("all", queries, routers).select(_RESULT), "neighbours"
            )
        is_trial = _id_hash_fraction() * _lookup_by_dims(counts) < routing.trial_queries
        trial_results = materialize(
            search("trial", queries.where(is_trial), routers), "tried", temp_dir
        )
        probe_counts = _estimate_probe_counts(trial_results, routing.coverage)
        routers |= {
            d: routers[d]._replace(probes=n, min_rows=k + 1)
            for d, n in probe_counts.items()
        }
        remaining_results = search("others", queries.where(~is_trial), routers)
        return materialize(
            trial_results.union(remaining_results).select(_RESULT), "neighbours"
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: HnswSettings = HnswSettings(),
    shard_rows: int | None = None,
    routing: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Build a temporary index and search it.

    Only ids and vectors are read. If either input is empty, the result is empty.
    """
    with temporary_table(
        build_index(embeddings, settings, shard_rows), "neighbour-index"
    ) as index:
        return search_index(index, queries, k, settings, routing=routing)


def _search_cells(
    index: DataFrame,
    probes: DataFrame,
    shards: dict[tuple, tuple],
    k: int,
    settings: HnswSettings,
    block_queries: int | None,
) -> DataFrame:
    """Return the ranked results from the probed cells, each with the ``probe`` that found it."""

    def search_block(nodes: pa.Table, block: pa.Table) -> pa.Table:
        results = [_ANSWERS.empty_table()]
        if len(nodes) and len(block):
            nodes, dims = nodes.sort_by("node"), nodes["dims"][0].as_py()
            layers = _unflatten_layers(nodes["neighbours"], settings.degree)
            graph = Graph(list_array_to_matrix(nodes["vector"], dims), layers)
            ids_by_node = pc.list_slice(nodes["vec_ids"], 0, k + 1).combine_chunks()
            for batch in block.combine_chunks().to_batches(graph.at_once):
                results.append(
                    _search_shard(graph, ids_by_node, batch, k, settings.search_beam)
                )
        return pa.concat_tables(results)

    probed_cells = []
    for (dims, cell), query_count in _count_by_cell(probes).items():
        block_size = block_queries or compute_group_size(
            query_count, max(dims, k * len(_ANSWERS))
        )
        probed_cells.append(
            (dims, cell, *shards[dims, cell], math.ceil(query_count / block_size))
        )

    def replicate(
        rows: DataFrame, id_col: str, first_id: Column, count_col: str
    ) -> DataFrame:
        layout = F.broadcast(
            create_small_dataframe(
                index.sparkSession, probed_cells, f"{_SHARDS}, blocks int"
            )
        )
        replica_id = F.explode(F.sequence(first_id, first_id + F.col(count_col) - 1))
        return rows.join(layout, _CELL).withColumn(id_col, replica_id)

    nodes = replicate(index.drop("centroid"), "block", F.lit(0), "blocks")
    blocks = replicate(probes, "shard", F.col("first_shard"), "shards")
    blocks = blocks.withColumn("block", F.pmod(F.hash("vec_id"), "blocks"))
    group_cols = ("dims", "shard", "block")
    cogrouped = nodes.groupBy(*group_cols).cogroup(blocks.groupBy(*group_cols))
    results = cogrouped.applyInArrow(search_block, from_arrow_schema(_ANSWERS))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k)


def _estimate_probe_counts(results: DataFrame, coverage: float) -> dict[int, int]:
    """Return, per dimension, the fewest probes that found the fraction ``coverage`` of results."""
    counts_by_probe = _count_by_cell(results.withColumnRenamed("probe", "cell"))
    probe_counts = {}
    for dims, entries in groupby(sorted(counts_by_probe), lambda key: key[0]):
        probes = [probe for _, probe in entries]
        cumulative = np.cumsum([counts_by_probe[dims, probe] for probe in probes])
        probe_counts[dims] = (
            probes[np.searchsorted(cumulative, coverage * cumulative[-1])] + 1
        )
    return probe_counts


def _search_shard(
    graph: Graph, ids_by_node: pa.Array, part: pa.RecordBatch, k: int, beam_width: int
) -> pa.Table:
    """Return a shard's top ``k`` results for each query in the batch ``part``."""
    queries = list_array_to_matrix(part["vector"], graph.vectors.shape[1])
    query_ids = part["vec_id"].to_numpy()
    nodes, scores = graph.search(queries, max(beam_width, k + 1))
    rows, cols = np.nonzero((nodes >= 0) & (scores >= scores[:, k, None]))
    nodes = nodes[rows, cols]
    scores = np.zeros(len(rows))
    for query_component, node_component in zip(queries.T, graph.vectors.T):
        scores += query_component[rows] * node_component[nodes]
    matched_ids = ids_by_node.take(nodes)
    hit_idx = pc.list_parent_indices(matched_ids).to_numpy()
    ids = matched_ids.flatten().to_numpy()
    order = np.lexsort((ids, -scores[hit_idx], rows[hit_idx]))
    order = order[ids[order] != query_ids[rows[hit_idx[order]]]]
    order = order[concat_ranges(0, np.diff(run_offsets(rows[hit_idx[order]]))) < k]
    hit_idx = hit_idx[order]
    query_metadata = part.select(["vec_id", "dims", "probe"]).take(rows[hit_idx])
    return pa.table(
        [query_metadata[0], ids[order], scores[hit_idx], *query_metadata.columns[1:]],
        schema=_ANSWERS,
    )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its dimension ``dims`` for the valid rows."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    valid_df = embeddings.where(
        is_finite & F.exists(vector, lambda component: component != 0)
    ).select(
        F.col("vec_id").cast("bigint"),
        vector.alias("vector"),
        F.size(vector).alias("dims"),
    )
    return valid_df.dropna(subset="vec_id")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("dims", F.size("vector"))


def _fit_cells(
    vectors: DataFrame, dims: int, rows: int, shard_rows: int, n_distinct_dims: int
) -> CellRouter:
    """Fit one cell per shard for vectors of size ``dims``, up to their share of the cell budget."""
    max_cells = (
        min(MAX_CELLS, MAX_GROUP_NUMBERS // (dims * SAMPLE_ROWS_PER_CELL))
        // n_distinct_dims
    )
    n_cells = min(math.ceil(rows / shard_rows), max_cells)
    sample = np.empty((0, dims))
    if n_cells > 1:
        sample_size = n_cells * SAMPLE_ROWS_PER_CELL
        # Prefilter so that only about twice the sample size is sorted in a single task.
        candidates = vectors.where(
            (F.col("dims") == dims) & (_id_hash_fraction() * rows <= 2 * sample_size)
        )
        sample_df = candidates.orderBy(_id_hash_fraction(), "vector").limit(sample_size)
        sample = list_array_to_matrix(sample_df.toArrow()["vector"], dims)
    centroids = fit_centroids(sample, n_cells)
    return CellRouter(
        np.arange(len(centroids)), centroids, np.zeros(len(centroids), int)
    )


def _read_cells(index: DataFrame) -> tuple[dict[int, CellRouter], dict[tuple, tuple]]:
    """Return a router per dimension that probes all cells, and the shard range per (dims, cell)."""
    summary = index.groupBy(_CELL).agg(
        F.min("shard").alias("first_shard"),
        (F.max("shard") - F.min("shard") + 1).alias("shards"),
        F.sum(F.size("vec_ids")).alias("rows"),
    )
    centroids = index.dropna(subset="centroid").select(*_CELL, "centroid").distinct()
    cells = sorted(_collect_cells(summary.join(centroids, _CELL)))
    routers = {}
    for dims, group in groupby(cells, lambda cell: cell.dims):
        cell_ids, row_counts, centroids = zip(
            *((c.cell, c.rows, c.centroid) for c in group)
        )
        routers[dims] = CellRouter(
            *map(np.array, (cell_ids, centroids, row_counts)), probes=len(cell_ids)
        )
    return routers, {
        (cell.dims, cell.cell): (cell.first_shard, cell.shards) for cell in cells
    }


def _count_by_dims(vectors: DataFrame) -> dict[int, int]:
    counts = vectors.groupBy("dims").count()
    return dict(collect_bounded(counts, MAX_VECTOR_LENGTHS, "the vector lengths"))


def _count_by_cell(rows: DataFrame) -> dict[tuple[int, int], int]:
    return {
        (dims, cell): n for dims, cell, n in _collect_cells(rows.groupBy(_CELL).count())
    }


def _collect_cells(cells: DataFrame) -> list[Row]:
    return collect_bounded(cells, MAX_CELLS + MAX_VECTOR_LENGTHS, "the table of cells")


def _id_hash_fraction() -> Column:
    """Hash ``vec_id`` to a deterministic value between 0 and 1."""
    return F.xxhash64("vec_id") / 2.0**64 + 0.5


def _lookup_by_dims(counts: dict[int, int]) -> Column:
    """Look up the count for a row's ``dims``; null if there is none."""
    map_entries = (F.lit(value) for pair in {0: 0, **counts}.items() for value in pair)
    return F.try_element_at(F.create_map(*map_entries), "dims")


def _flatten_layers(layers: list[np.ndarray]) -> pa.Array:
    sizes = sum(
        layer.shape[1] * (np.arange(len(layers[0])) < len(layer)) for layer in layers
    )
    offsets, layer_offset = sizes_to_offsets(sizes), 0
    flat = np.empty(offsets[-1], np.int32)
    for layer in layers:
        flat[offsets[: len(layer), None] + layer_offset + np.arange(layer.shape[1])] = (
            layer
        )
        layer_offset += layer.shape[1]
    return to_list_array(flat, offsets)


def _unflatten_layers(neighbours: pa.ChunkedArray, degree: int) -> list[np.ndarray]:
    flat, sizes = (
        f(neighbours).to_numpy() for f in (pc.list_flatten, pc.list_value_length)
    )
    starts = sizes_to_offsets(sizes)[:-1]
    layer_bounds = [0, *range(2 * degree, sizes[0] + 1, degree)]
    return [
        flat[starts[sizes >= b, None] + np.arange(a, b)]
        for a, b in pairwise(layer_bounds)
    ]
