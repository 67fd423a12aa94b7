"""Coarse quantisation of vectors into cells, used to shard vectors and route queries to shards.

Each vector belongs to the cell whose unit-length centroid has the largest inner product with it.
Centroids are fitted on a sample with spherical k-means (Dhillon and Modha, 2001).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskgauge.llm.arrays import sizes_to_offsets, run_offsets
from riskgauge.llm.batches import (
    to_list_array,
    list_array_to_matrix,
    with_computed_columns,
)

_KMEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 1024
# Keeps a slice's similarity matrix against a few thousand centroids within a few megabytes.
_SLICE_SIZE = 2**17


class CellRouter(NamedTuple):
    """Routes a vector to its ``probes`` nearest cells, adding more until they hold ``min_rows``."""

    cells: np.ndarray
    centroids: np.ndarray
    cell_rows: np.ndarray
    probes: int = 1
    min_rows: int = 0

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector index and cell id of every probe, nearest cell first for each vector."""
        order = np.argsort(-directions(vectors) @ self.centroids.T, kind="stable")
        sizes = self.cell_rows[order]
        below_min_rows = sizes.cumsum(axis=1) - sizes < self.min_rows
        vector_idx, ranks = np.nonzero(
            below_min_rows | (np.arange(len(self.centroids)) < self.probes)
        )
        return vector_idx, self.cells[order[vector_idx, ranks]]


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows without overflow or underflow. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids to a shuffled sample, or return one if it is empty."""
    if not len(sample):
        return directions(np.ones((1, sample.shape[1])))
    points = directions(sample)
    centroids = points[:max_centroids]
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        order = np.argsort(assignments, kind="stable")
        sums = np.add.reduceat(points[order], run_offsets(assignments[order])[:-1])
        # Opposite vectors can cancel out, leaving a zero sum that cannot be normalised.
        if sums.any():
            centroids = directions(sums[sums.any(axis=1)])
    return centroids


def with_cells(rows: DataFrame, routers: dict[int, CellRouter]) -> DataFrame:
    """Add ``cells`` using the router for each ``vector``'s dimension; empty if there is no router."""

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[list]:
        for vectors in batches:
            lengths = pc.list_value_length(vectors).to_numpy()
            probes = [np.empty((2, 0), int)]
            for dims in routers.keys() & set(lengths.tolist()):
                row_idx = np.flatnonzero(lengths == dims)
                vector_idx, cells = routers[dims].visits(
                    list_array_to_matrix(vectors.take(row_idx), dims)
                )
                probes.append([row_idx[vector_idx], cells])
            vector_idx, cells = np.hstack(probes)
            ordered_cells = cells[np.argsort(vector_idx, kind="stable")].astype(
                np.int32
            )
            yield [
                to_list_array(
                    ordered_cells,
                    sizes_to_offsets(np.bincount(vector_idx, minlength=len(vectors))),
                )
            ]

    return with_computed_columns(
        rows, "vector", assign_cells, "cells array<int>", _SLICE_SIZE
    )
