"""Distributed training data for fitting several gradient-boosted models at once."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.models.boosting import BinnedRows, FitSpec, TreeLevel, histogram_shape
from riskgauge.models.trees import Tree, to_numpy_columns
from riskgauge.runtime import temporary_table

ROUNDS_PER_CHECKPOINT = 5
# Below the minimum, task startup takes longer than aggregating the rows.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000
# Per-task histograms are merged on the driver up to this total size, and by a shuffle above it.
MAX_BYTES_TO_COLLECT = 64 * 2**20

Batches = Iterator[pa.RecordBatch]

_BLOCK_ROWS = 2**16
_BLOCK_SCHEMA = "fit bigint, block binary"
_SLICE_SUMS = 2**12
_SLICE_SCHEMA = "start bigint, sums binary"


class DistributedRows:
    """Binned rows cached in a DataFrame as serialized blocks, to avoid reconversion on each pass.

    One scan bins the rows for all fits, and one job aggregates a tree level for all of them. The
    first job of a round also applies the previous round's trees to the cached margins, so each tree
    is evaluated once. Periodic checkpoints to shared storage bound the cost of a lost executor.
    """

    def __init__(self, rows: DataFrame, fits: Sequence[FitSpec], total_rows: int):
        self._binnings = [(fit.edges, fit.class_weights) for fit in fits]
        cores = rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, math.ceil(total_rows / MIN_ROWS_PER_TASK))
        self._tasks = parallelism * math.ceil(
            total_rows / (parallelism * MAX_ROWS_PER_TASK)
        )
        self._is_large = total_rows > MAX_ROWS_PER_TASK
        binned_df = rows.coalesce(self._tasks).mapInArrow(
            lambda batches: _serialize_blocks(_bin_batches(batches, fits)),
            _BLOCK_SCHEMA,
        )
        self._hold(binned_df, ExitStack())

    def close(self) -> None:
        """Unpersist the cached blocks and release the checkpoint."""
        self._blocks.unpersist()
        self._release_outdated()
        self._stored.close()

    def add(self, trees: Sequence[Sequence[Tree]]) -> None:
        """Queue each fit's completed trees to be added to its margins."""
        self._recent.append(trees)
        self._unwritten_rounds += 1

    def histograms(self, levels: Sequence[TreeLevel]) -> list[np.ndarray]:
        """Return each fit's histogram over all rows, indexed by statistic, leaf, feature, bin."""
        if self._unwritten_rounds >= ROUNDS_PER_CHECKPOINT:
            self._checkpoint()
        elif self._recent:
            self._outdated, self._blocks = self._blocks, self._advanced().persist()
            self._recent = []
        sums = self._sum(levels)
        self._release_outdated()
        return sums

    def _sum(self, levels: Sequence[TreeLevel]) -> list[np.ndarray]:
        binnings = self._binnings
        shapes = [
            histogram_shape(level.leaves, e) for level, (e, _) in zip(levels, binnings)
        ]
        *offsets, size = np.cumsum([math.prod(shape) for shape in shapes]).tolist()

        def split_by_fit(sums: np.ndarray) -> list[np.ndarray]:
            return [
                chunk.reshape(shape)
                for chunk, shape in zip(np.split(sums, offsets), shapes)
            ]

        def aggregate_partition(blocks: Batches) -> Batches:
            fit_histograms = split_by_fit(sums := np.zeros(size))
            for fit_index, rows in _deserialize_blocks(blocks, binnings, recent=()):
                fit_histograms[fit_index] += rows.histograms(*levels[fit_index])
            starts = range(0, size, _SLICE_SUMS)
            yield from _to_histogram_slices(
                {start: sums[start : start + _SLICE_SUMS] for start in starts}
            )

        slices_df = self._blocks.mapInArrow(aggregate_partition, _SLICE_SCHEMA)
        if self._tasks * size * 8 > MAX_BYTES_TO_COLLECT:
            slices_df = slices_df.repartition("start").mapInArrow(
                lambda batches: _to_histogram_slices(_sum_histogram_slices(batches)),
                _SLICE_SCHEMA,
            )
        totals = np.zeros(size)
        for start, sums in _sum_histogram_slices(
            slices_df.toArrow().to_batches()
        ).items():
            totals[start : start + len(sums)] = sums
        return split_by_fit(totals)

    def _hold(self, blocks_df: DataFrame, exit_stack: ExitStack) -> None:
        # Repartition large inputs: coalesce can neither split nor rebalance the scan's partitions,
        # and each row is duplicated across many fits.
        set_partitions = blocks_df.repartition if self._is_large else blocks_df.coalesce
        self._blocks, self._stored = set_partitions(self._tasks).persist(), exit_stack
        self._outdated, self._unwritten_rounds = None, 0
        self._recent: list[Sequence[Sequence[Tree]]] = []

    def _release_outdated(self) -> None:
        if self._outdated is not None:
            self._outdated.unpersist()
            self._outdated = None

    def _advanced(self) -> DataFrame:
        state = self._binnings, list(self._recent)
        return self._blocks.mapInArrow(
            lambda blocks: _serialize_blocks(_deserialize_blocks(blocks, *state)),
            _BLOCK_SCHEMA,
        )

    def _checkpoint(self) -> None:
        exit_stack = ExitStack()
        blocks_df = exit_stack.enter_context(
            temporary_table(self._advanced(), "boosting")
        )
        self.close()
        self._hold(blocks_df, exit_stack)


def _to_histogram_slices(sums: Mapping[int, np.ndarray]) -> Batches:
    """Serialize histogram slices as one row each, keyed by start offset."""
    if sums:
        serialized = [values.tobytes() for values in sums.values()]
        yield pa.record_batch({"start": list(sums), "sums": serialized})


def _sum_histogram_slices(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum histogram slices, grouped by start offset."""
    totals = {}
    for batch in batches:
        for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
            totals[start] = totals.get(start, 0) + np.frombuffer(sums.as_buffer())
    return totals


def _gathered(batches: Batches) -> Iterator[pa.Table]:
    """Concatenate batches into tables of at least ``_BLOCK_ROWS`` rows; the last may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _bin_batches(
    batches: Batches, fits: Sequence[FitSpec]
) -> Iterator[tuple[int, BinnedRows]]:
    """Yield (fit index, binned rows) pairs, binning each fit's rows with its own bin edges."""
    for table in _gathered(batches):
        *features, labels, fit_bitmask = to_numpy_columns(
            table, table.column_names
        ).values()
        for fit_index, fit in enumerate(fits):
            if len(row_indices := np.flatnonzero(fit_bitmask >> fit_index & 1)):
                columns = {
                    name: values[row_indices]
                    for name, values in zip(fit.edges, features)
                }
                yield fit_index, BinnedRows.from_values(
                    columns, labels[row_indices], fit
                )


def _serialize_blocks(parts: Iterable[tuple[int, BinnedRows]]) -> Batches:
    for fit_index, rows in parts:
        buffer = io.BytesIO()
        for array in (rows.bins, rows.groups, rows.labels, rows.margins):
            np.save(buffer, array)
        yield pa.record_batch({"fit": [fit_index], "block": [buffer.getvalue()]})


def _deserialize_blocks(
    batches: Batches,
    binnings: Sequence[tuple],
    recent: Sequence[Sequence[Sequence[Tree]]],
) -> Iterator[tuple[int, BinnedRows]]:
    for batch in batches:
        for fit_index, serialized in zip(batch["fit"].to_pylist(), batch["block"]):
            buffer = io.BytesIO(serialized.as_py())
            rows = BinnedRows(
                *(np.load(buffer) for _ in range(4)), *binnings[fit_index]
            )
            for trees in recent:
                rows.add(trees[fit_index])
            yield fit_index, rows
