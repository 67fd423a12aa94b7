"""Hierarchical navigable small-world (HNSW) graph for maximum inner product search.

Follows Malkov and Yashunin (2018), with searches and insertions batched as vectorized array
operations. Node ids are assigned in descending level order, so each layer is a dense adjacency
array over the lowest ids, with a fixed number of neighbour slots per node. Empty slots hold -1.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskgauge.llm.arrays import concat_ranges, run_offsets

# Budget for batch size times vector dimension, used to choose the number of queries per batch.
_MAX_COMPONENTS_PER_BATCH = 2**14
_MAX_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 6


@dataclass(frozen=True)
class HnswSettings:
    """HNSW parameters. Nodes have ``degree`` (M) links per layer, doubled in the base layer.

    ``build_beam`` (efConstruction) and ``search_beam`` (efSearch) are the beam widths.
    """

    degree: int = 16
    build_beam: int = 64
    search_beam: int = 160


class Beam(NamedTuple):
    """Candidate ``nodes`` and ``scores`` per query, best first, padded with -1 and -inf."""

    nodes: np.ndarray
    scores: np.ndarray


def assign_levels(hashes: np.ndarray, degree: int) -> np.ndarray:
    """Return each node's top layer. A layer keeps about 1/``degree`` of the nodes below it."""
    return (-np.log((hashes + 1.0) / 2**64) / np.log(degree)).astype(int)


class Graph(NamedTuple):
    """An HNSW index: the node ``vectors`` and one adjacency array per layer, base layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, settings: HnswSettings
    ) -> "Graph":
        """Build the graph. Nodes must be sorted by ``levels`` in descending order."""
        sizes = np.bincount(levels)[::-1].cumsum()[::-1]
        max_degrees = [
            settings.degree * (1 if layer else 2) for layer in range(len(sizes))
        ]
        graph = cls(
            vectors, [np.full(shape, -1, np.int32) for shape in zip(sizes, max_degrees)]
        )
        for start in range(0, len(vectors), graph.at_once):
            graph._insert(
                np.arange(start, min(start + graph.at_once, len(vectors))), settings
            )
        # Link the base layer in a ring so that every node is reachable, even with a small norm.
        base_layer = graph.layers[0]
        successors = np.roll(np.arange(len(vectors)), -1)
        unlinked = ~(base_layer == successors[:, None]).any(axis=1)
        base_layer[unlinked, -1] = successors[unlinked]
        return graph

    @property
    def at_once(self) -> int:
        """The query batch size to use for :meth:`search`."""
        return int(
            np.clip(
                _MAX_COMPONENTS_PER_BATCH // self.vectors.shape[1], 8, _MAX_BATCH_SIZE
            )
        )

    def search(self, queries: np.ndarray, beam_width: int) -> Beam:
        """Return the top ``beam_width`` nodes per query, descending from the entry point."""
        beam = self._entry(queries)
        for layer in reversed(range(len(self.layers))):
            beam = self._explore(
                self.layers[layer], queries, beam, 1 if layer else beam_width
            )
        return beam

    def _entry(self, queries: np.ndarray) -> Beam:
        return Beam(np.zeros((len(queries), 1), np.int32), queries @ self.vectors[:1].T)

    def _explore(
        self, links: np.ndarray, queries: np.ndarray, entry: Beam, width: int
    ) -> Beam:
        """Run beam search on one layer until every node in each query's beam is expanded."""
        nodes, scores = _pad_beam(entry, width)
        # Empty slots (-1) index the extra sentinel column at the end.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        visited[:, -1] = True
        pending = nodes >= 0
        while len(active := np.flatnonzero(pending.any(axis=1))):
            rows = active[:, None]
            frontier = []
            for slot in np.argsort(~pending[active], kind="stable").T[
                :_EXPANSIONS_PER_STEP
            ]:
                neighbours = links[nodes[active, slot]]
                neighbours[visited[rows, neighbours] | ~pending[active, slot, None]] = (
                    -1
                )
                visited[rows, neighbours], pending[active, slot] = True, False
                frontier.append(neighbours)
            frontier = np.hstack(frontier)
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], frontier)]
            )
            top = np.argsort(-merged_scores, kind="stable")[:, :width]
            scores[active] = np.take_along_axis(merged_scores, top, 1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], frontier]), top, 1
            )
            pending[active] = np.take_along_axis(
                np.hstack([pending[active], frontier >= 0]), top, 1
            )
        return Beam(nodes, scores)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        rows, slots = np.nonzero(nodes >= 0)
        scores = np.full(nodes.shape, -np.inf)
        for start in range(0, len(rows), 4 * self.at_once):
            row, slot = (
                indices[start : start + 4 * self.at_once] for indices in (rows, slots)
            )
            pairs = queries.take(row, axis=0), self.vectors.take(
                nodes[row, slot], axis=0
            )
            scores[row, slot] = np.vecdot(*pairs)
        return scores

    def _insert(self, new_ids: np.ndarray, settings: HnswSettings) -> None:
        """Insert a batch of consecutive nodes, linking them to top search hits and each other."""
        vectors = self.vectors[new_ids]
        beam = self._entry(vectors)
        for links in reversed(self.layers):
            n_new = np.count_nonzero(new_ids < len(links))
            beam = self._explore(
                links, vectors, beam, settings.build_beam if n_new else 1
            )
            if n_new:
                new_vectors = vectors[:n_new]
                peers = np.tile(new_ids[:n_new], (n_new, 1))
                peer_scores = new_vectors @ new_vectors.T
                np.fill_diagonal(peer_scores, -np.inf)
                hit_scores = np.where(
                    beam.nodes[:n_new] < new_ids[0], beam.scores[:n_new], -np.inf
                )
                candidates = Beam(
                    np.hstack([beam.nodes[:n_new], peers]),
                    np.hstack([hit_scores, peer_scores]),
                )
                selected = self._diverse(
                    _select_top_k(candidates, settings.build_beam), settings.degree
                )
                links[new_ids[:n_new], : settings.degree] = selected.nodes
                self._link_back(links, new_ids[:n_new], selected)

    def _link_back(
        self, links: np.ndarray, new_ids: np.ndarray, selected: Beam
    ) -> None:
        """Add reverse edges to the new nodes, pruning neighbour lists that overflow."""
        max_degree = links.shape[1]
        sources, (targets, scores) = np.repeat(new_ids, selected.nodes.shape[1]), map(
            np.ravel, selected
        )
        edges = np.flatnonzero(
            (targets >= 0) & ~(links[targets] == sources[:, None]).any(axis=1)
        )
        edges = edges[np.lexsort((-scores[edges], targets[edges]))]
        offsets = run_offsets(targets[edges])
        target_ids = targets[edges[offsets[:-1]]]
        counts = np.diff(offsets)
        by_count = np.argsort(counts, kind="stable")
        for start in range(0, len(target_ids), self.at_once):
            batch = by_count[start : start + self.at_once]
            new_links = np.full((len(batch), counts[batch].max()), -1)
            mask = np.arange(new_links.shape[1]) < counts[batch, None]
            new_links[mask] = sources[
                edges[concat_ranges(offsets[batch], counts[batch])]
            ]
            merged = -np.sort(-np.hstack([links[target_ids[batch]], new_links]))
            overflow = merged[:, max_degree] >= 0
            candidates = Beam(
                merged[overflow],
                self._scores(
                    self.vectors[target_ids[batch][overflow]], merged[overflow]
                ),
            )
            width = min(merged.shape[1], 2 * max_degree)
            merged[overflow, :max_degree] = self._diverse(
                _select_top_k(candidates, width), max_degree
            ).nodes
            links[target_ids[batch]] = merged[:, :max_degree]

    def _diverse(self, ranked: Beam, k: int) -> Beam:
        """Select ``k`` neighbours using the HNSW diversity heuristic.

        A candidate that is closer to a higher-ranked selected neighbour than to the query is
        pruned, and is used only to fill any remaining slots.
        """
        vectors = self.vectors[ranked.nodes]
        dominates = vectors @ vectors.mT > ranked.scores[:, None]
        pruned = ranked.nodes < 0
        for rank in range(pruned.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        order = np.argsort(pruned, kind="stable")[:, :k]
        return _pad_beam(
            Beam(*(np.take_along_axis(field, order, 1) for field in ranked)), k
        )


def _select_top_k(candidates: Beam, k: int) -> Beam:
    order = np.argsort(-candidates.scores, kind="stable")[:, :k]
    nodes, scores = (np.take_along_axis(field, order, 1) for field in candidates)
    return Beam(np.where(scores > -np.inf, nodes, -1), scores)


def _pad_beam(beam: Beam, width: int) -> Beam:
    padding = ((0, 0), (0, max(0, width - beam.nodes.shape[1])))
    return Beam(
        np.pad(beam.nodes[:, :width], padding, constant_values=-1),
        np.pad(beam.scores[:, :width], padding, constant_values=-np.inf),
    )
