"""A causal self-attention language model over subword ids, in NumPy.

A single attention layer with a learned relative position bias adds a context vector to each token
embedding. Texts are processed in overlapping windows: each predicts ``stride`` new tokens and also
attends to the preceding ``overlap`` tokens, so every token is predicted exactly once and always
with context. The output layer is a hierarchical softmax over a Huffman tree (Mikolov et al., 2013),
which gives exactly normalised probabilities from a few logistic decisions per token.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskgauge.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)

WEIGHT_NAMES = ("embeddings", "matching", "mixing", "distances", "decisions")

_WINDOWS_PER_BATCH = 96
# Number of gradient steps whose weight-independent indices are precomputed together.
_STEPS_PER_CHUNK = 16
# Exponentiating a larger attention score risks float32 overflow.
_MAX_SCORE = 30.0
# Tokens per tile. These are adjacent in the tree and share one matrix of their path nodes.
_TILE_TOKENS = 32
# Number of nodes near the root that every tile includes, so individual paths can omit them.
_TOP_NODES = 3


@dataclass(frozen=True)
class ModelShape:
    """Embedding width and context window dimensions."""

    width: int = 16
    stride: int = 16
    overlap: int = 8


class Paths(NamedTuple):
    """Tree paths: id i visits ``nodes[offsets[i]:offsets[i + 1]]``, branching to ``sides``."""

    nodes: np.ndarray
    sides: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> "Paths":
        """Return the paths filtered to the entries selected by ``mask``."""
        return Paths(
            self.nodes[mask], self.sides[mask], sizes_to_offsets(mask)[self.offsets]
        )


class TokenTiles(NamedTuple):
    """A batch's tokens, sorted by the leaf order of their targets and split into equal tiles.

    Tile t contains the tokens ``slots[t]`` and their path nodes ``nodes[t]``, padded with -1.
    ``sides[t]`` holds the branch signs by node and token, with 0 for nodes off a token's path.
    ``places`` is the inverse permutation: slot i is at sorted position ``places[i]``.
    """

    slots: np.ndarray
    places: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray


class SplitPaths(NamedTuple):
    """Tree paths split into the shared top nodes (``crown``) and per-id lower paths (``twigs``).

    ``ranks`` numbers the leaves from left to right. A node's row of ``spans`` holds the ranks at
    which its left subtree starts, its right subtree starts, and its right subtree ends (exclusive).
    Both have a trailing sentinel row, so the padding target -1 visits no node and no target visits
    the padding node -1.
    """

    twigs: Paths
    crown: np.ndarray
    ranks: np.ndarray
    spans: np.ndarray

    def tiles(self, targets: np.ndarray) -> list[TokenTiles]:
        """Build the tiles for each batch (a row of ``targets``), padding its last tile."""
        padding = -targets.shape[1] % _TILE_TOKENS
        targets = np.pad(targets, [(0, 0), (0, padding)], constant_values=-1)
        slots = self.ranks.take(targets).argsort(kind="stable")
        positions = np.empty_like(slots)
        order = slots + np.arange(0, slots.size, slots.shape[1])[:, None]
        positions.ravel()[order] = np.arange(slots.shape[1])
        ids = targets.take(order).reshape(-1, _TILE_TOKENS)
        ranks = self.ranks.take(ids)
        nodes, sizes = self._passed(ids, ranks)

        bounds = self.spans.take(nodes, 0).T.copy()
        num_before = np.zeros(bounds.shape, np.uint8)
        for column in ranks.T.copy():
            num_before += (column < bounds).view(np.uint8)
        left, right, end = num_before.astype(np.int32)
        patterns = (left * (_TILE_TOKENS + 1) + right) * (_TILE_TOKENS + 1) + end
        sides = _build_branch_patterns().take(patterns.T, 0)

        slots, nodes, sides, sizes = (
            by_tile.reshape(len(targets), -1, *by_tile.shape[1:])
            for by_tile in (slots.reshape(ids.shape), nodes, sides, sizes)
        )
        return [
            TokenTiles(
                slots[n], positions[n], nodes[n, :, :max_nodes], sides[n, :, :max_nodes]
            )
            for n, max_nodes in enumerate(sizes.max(axis=1).tolist())
        ]

    def _passed(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct path nodes of each tile, padded with -1, and their counts."""
        # To deduplicate, a token adds only nodes whose span starts after the previous token's rank.
        min_start = np.zeros_like(ranks)
        min_start[:, 1:] = ranks[:, :-1] + 1
        first_idx = np.flatnonzero((ranks >= min_start) & (ids >= 0))
        starts = self.twigs.offsets.take(ids.take(first_idx))
        depths = self.twigs.offsets[1:].take(ids.take(first_idx)) - starts
        path_idx = parent_indices(depths)
        entry_idx = (starts + depths - depths.cumsum()).take(path_idx) + np.arange(
            len(path_idx)
        )
        path_nodes = self.twigs.nodes.take(entry_idx)
        new_idx = np.flatnonzero(
            self.spans[:, 0].take(path_nodes)
            >= min_start.take(first_idx).take(path_idx)
        )
        sizes = np.bincount(
            (first_idx // _TILE_TOKENS).take(path_idx.take(new_idx)), minlength=len(ids)
        )
        lower_nodes = np.full((len(ids), sizes.max()), -1)
        lower_nodes[np.arange(sizes.max()) < sizes[:, None]] = path_nodes.take(new_idx)
        return (
            np.hstack([np.tile(self.crown, (len(ids), 1)), lower_nodes]),
            len(self.crown) + sizes,
        )


class CodeTree(NamedTuple):
    """A binary tree indexed by leaves (token ids) first, then internal nodes, with the root last."""

    parents: np.ndarray
    sides: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CodeTree":
        """Build a Huffman tree, which gives frequent ids short paths."""
        parents = np.zeros(2 * len(counts) - 2, np.int32)
        sides = np.ones(len(parents), np.int8)
        heap = sorted(zip(counts.tolist(), range(len(counts))))
        for node in range(len(counts), len(parents) + 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left] = parents[right] = node
            sides[left] = -1
            heapq.heappush(heap, (left_count + right_count, node))
        return cls(parents, sides)

    def paths(self) -> Paths:
        """Return each id's leaf-to-root path, with internal nodes numbered from 0."""
        vocab_size = len(self.parents) // 2 + 1
        leaves = current = np.arange(vocab_size)
        levels = []
        depths = np.zeros(vocab_size, np.int64)
        while len(current):
            levels.append((leaves, current))
            depths[leaves] += 1
            below_root = self.parents[current] < len(self.parents)
            leaves = leaves[below_root]
            current = self.parents[current][below_root]
        offsets = sizes_to_offsets(depths)
        children = np.empty(offsets[-1], np.int32)
        for height, (leaves, current) in enumerate(levels):
            children[offsets[leaves] + height] = current
        return Paths(self.parents[children] - vocab_size, self.sides[children], offsets)

    def split_paths(self, num_top_nodes: int = _TOP_NODES) -> SplitPaths:
        """Split the paths below the last ``num_top_nodes`` nodes, which are the most visited."""
        paths = self.paths()
        num_internal = len(self.parents) // 2
        cutoff = max(num_internal - num_top_nodes, 0)
        left, right = (
            np.bincount(paths.nodes[paths.sides == side], minlength=num_internal)
            for side in (-1, 1)
        )
        ranks = reduce_lists(
            np.add, left[paths.nodes] * (paths.sides > 0), paths.offsets
        )
        starts = np.full(num_internal, num_internal)
        np.minimum.at(starts, paths.nodes, np.repeat(ranks, np.diff(paths.offsets)))
        spans = np.zeros((num_internal + 1, 3), np.min_scalar_type(num_internal + 2))
        spans[:-1] = np.column_stack([starts, left, right]).cumsum(axis=1)
        ranks = np.append(ranks, num_internal + 1).astype(spans.dtype)
        return SplitPaths(
            paths.only(paths.nodes < cutoff),
            np.arange(cutoff, num_internal),
            ranks,
            spans,
        )


class ContextWindows(NamedTuple):
    """Texts packed into attention windows.

    Slot i has input ``inputs[overlap + i]`` and target ``targets[i]``, which is -1 for padding.
    Text t occupies the slots ``offsets[t]:offsets[t + 1]``, a whole number of windows.
    """

    inputs: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray


class AttentionModel(NamedTuple):
    """Model weights. The last id is the end-of-text token, which also left-pads each text."""

    shape: ModelShape
    tree: CodeTree
    embeddings: np.ndarray
    matching: np.ndarray
    mixing: np.ndarray
    distances: np.ndarray
    decisions: np.ndarray

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> ContextWindows:
        """Pack texts into windows, with enough padding that no window spans two texts."""
        stride = self.shape.stride
        overlap = self.shape.overlap
        eos_id = len(self.embeddings) - 1
        lengths = np.diff(offsets)
        slot_offsets = sizes_to_offsets(-(-(lengths + 1 + overlap) // stride) * stride)
        positions = concat_ranges(slot_offsets[:-1], lengths)
        inputs = np.full(overlap + slot_offsets[-1], eos_id)
        targets = np.full(slot_offsets[-1], -1, np.int32)
        inputs[overlap + 1 :][positions] = targets[positions] = ids
        targets[slot_offsets[:-1] + lengths] = eos_id
        return ContextWindows(inputs, targets, slot_offsets)

    def gates(self) -> np.ndarray:
        """Return a window's attention multipliers: exp(position bias) with a causal mask."""
        lags = _relative_distances(self.shape)
        return np.exp(self.distances)[lags] * (lags >= 0)


class WeightTable:
    """All model weights packed into one matrix, ``rows``, so a step can update them together."""

    def __init__(self, model: AttentionModel):
        self.shape = model.shape
        self.tree = model.tree
        width = model.shape.width
        self._shapes = {name: getattr(model, name).shape for name in WEIGHT_NAMES}
        *starts, end = sizes_to_offsets(
            [-(-getattr(model, name).size // width) for name in WEIGHT_NAMES]
        )
        self.starts = dict(zip(WEIGHT_NAMES, starts))
        self.rows = np.zeros((end, width), np.float32)
        for name in WEIGHT_NAMES:
            self.part(name)[:] = getattr(model, name)

    def part(self, name: str) -> np.ndarray:
        """Return a view of the named weight array."""
        shape = self._shapes[name]
        return self.rows[self.starts[name] :].ravel()[: math.prod(shape)].reshape(shape)

    def model(self) -> AttentionModel:
        """Return a model whose weights are views into ``rows``."""
        return AttentionModel(self.shape, self.tree, *map(self.part, WEIGHT_NAMES))


class TextScorer:
    """Scores texts with a model, using lookup tables precomputed once per task."""

    def __init__(self, model: AttentionModel):
        self.model = model
        self._gates = np.tile(model.gates(), (_WINDOWS_PER_BATCH, 1, 1))
        # A last column of ones sums the attention weights, giving the softmax denominator.
        self._values = model.embeddings @ model.mixing
        self._values[:, -1] = 1
        self._nodes, self._sides, self._path_offsets = model.tree.paths()
        self._held = np.empty((0, model.shape.width), np.float32)
        self._wrong_turns: dict[int, np.ndarray] = {}
        self._sums: dict[int, np.ndarray] = {}

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        windows = self.model.windows(ids, offsets)
        inverse_probs = np.ones(len(windows.targets), np.float32)
        with np.errstate(over="ignore"):
            for _, slots, _, error_odds in self._by_target(windows):
                error_odds += 1
                inverse_probs[slots] = np.multiply.reduce(error_odds)
        token_losses = np.log(
            np.minimum(inverse_probs, np.finfo(np.float32).max)
        ).astype(float)
        return -reduce_lists(np.add, token_losses, windows.offsets) / np.log(10)

    def observe(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Accumulate statistics from these texts for :meth:`decision_sums`."""
        with np.errstate(over="ignore"):
            for target, _, states, error_odds in self._by_target(
                self.model.windows(ids, offsets)
            ):
                error_odds += 1
                error_probs = np.subtract(
                    1, np.reciprocal(error_odds, out=error_odds), out=error_odds
                )
                # The copy avoids the symmetric matmul routine, which is slower for so few columns.
                sums = np.concatenate(
                    [states.T.dot(states.copy()), error_probs.dot(states)]
                )
                self._sums[target] = sums + self._sums.get(target, 0)

    def decision_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the internal nodes visited by observed tokens and a statistics matrix for each.

        The last row is the log-likelihood gradient; the rest is the hidden states' Gram matrix.
        """
        width = self.model.shape.width
        paths = {
            target: slice(*self._path_offsets[target : target + 2])
            for target in self._sums
        }
        visited = np.unique(
            np.concatenate([self._nodes[p] for p in [slice(0), *paths.values()]])
        )
        totals = np.zeros((len(visited), width + 1, width), np.float32)
        for target, path in paths.items():
            rows = np.searchsorted(visited, self._nodes[path])
            sums = self._sums.pop(target)
            totals[rows, :width] += sums[:width]
            totals[rows, width] += sums[width:] * self._sides[path, None]
        return visited, totals

    def _states(self, inputs: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute hidden states by batched causal attention, with slot i in row ``positions[i]``.

        The result is only valid until the next call, which reuses the same buffer.
        """
        width, stride, overlap = astuple(self.model.shape)
        num_slots = _WINDOWS_PER_BATCH * stride
        inputs = np.pad(inputs, (0, (overlap - len(inputs)) % num_slots))
        if len(self._held) < len(positions):
            self._held = _empty_aligned(len(positions), width)
        # The buffers are reused across batches and together fit in the CPU cache.
        embedded, value_buffer = _empty_aligned(2, overlap + num_slots, width)
        # Small matmuls are several times faster when the second operand is not a transposed view.
        key_buffer = _empty_aligned(width, overlap + num_slots)
        keys = sliding_window_view(key_buffer, overlap + stride, axis=1)[
            :, ::stride
        ].swapaxes(0, 1)
        values = sliding_window_view(value_buffer, overlap + stride, axis=0)[
            ::stride
        ].mT
        states, totals = _empty_aligned(2, num_slots, width)
        queries, context = (
            rows.reshape(-1, stride, width) for rows in (embedded[overlap:], states)
        )
        weights = _empty_aligned(*self._gates.shape)
        broadcast_last = np.zeros((width, width), np.float32)
        broadcast_last[-1] = 1
        output_rows = _as_row_view(self._held)
        batch_rows = _as_row_view(states)
        for start in range(0, len(positions), num_slots):
            ids = inputs[start : start + overlap + num_slots]
            self.model.embeddings.take(ids, 0, embedded, "clip")
            self._values.take(ids, 0, value_buffer, "clip")
            np.matmul(self.model.matching, embedded.T, out=key_buffer)
            _clipped_exp(np.matmul(queries, keys, out=weights))
            weights *= self._gates
            np.matmul(weights, values, out=context)
            states /= np.matmul(states, broadcast_last, out=totals)
            states += embedded[overlap:]
            states[:, -1] = 1
            output_rows.put(positions[start : start + num_slots], batch_rows, "clip")
        return self._held

    def _by_target(self, windows: ContextWindows) -> Iterator[tuple]:
        """Yield each target id with its slots, hidden states and per-node wrong-branch odds."""
        sort_keys = (windows.targets + 1).astype(
            np.min_scalar_type(len(self.model.embeddings))
        )
        order = np.argsort(sort_keys, kind="stable")
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        states = self._states(windows.inputs, positions)
        counts = np.bincount(sort_keys)
        ends = counts.cumsum().tolist()
        for target in np.flatnonzero(counts[1:]).tolist():
            rows = slice(ends[target], ends[target + 1])
            if target not in self._wrong_turns:
                path = slice(*self._path_offsets[target : target + 2])
                node_weights = self.model.decisions[self._nodes[path]]
                self._wrong_turns[target] = np.asfortranarray(
                    node_weights * -self._sides[path, None]
                )
            error_logits = self._wrong_turns[target].dot(states[rows].T)
            yield target, order[rows], states[rows], np.exp(
                error_logits, out=error_logits
            )


def compute_decision_updates(sums: np.ndarray, damping: float = 4.0) -> np.ndarray:
    """Compute each node's weight update from its :meth:`TextScorer.decision_sums` over any texts.

    A quarter of the Gram matrix bounds the Hessian of the logistic loss (Böhning and Lindsay,
    1988), so this Newton step never decreases the likelihood of those texts.
    """
    curvature = sums[:, :-1] / 4 + damping * np.eye(sums.shape[-1])
    return np.linalg.solve(curvature, sums[:, -1, :, None])[..., 0]


class Trainer:
    """Adagrad trainer for a ``model`` initialised from token counts (end-of-text count last)."""

    def __init__(
        self,
        counts: np.ndarray,
        shape: ModelShape,
        windows_per_step: int = 64,
        learning_rate: float = 0.3,
        seed: int = 42,
    ):
        self._windows_per_step = windows_per_step
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._weights = WeightTable(_init_model(counts + 0.02, shape, self._random))
        self._squares = np.ones_like(self._weights.rows)

    @property
    def model(self) -> AttentionModel:
        """The current model. Further training steps update it in place."""
        return self._weights.model()

    def warm_up(self, ids: np.ndarray, offsets: np.ndarray, steps: int) -> None:
        """Run ``steps`` gradient steps on these texts, cycling through them as needed."""
        if len(offsets) > 1:
            (inputs, targets), paths = (
                self._examples(ids, offsets),
                self.model.tree.split_paths(),
            )
            order = self._random.permutation(len(targets))
            self._steps(
                paths,
                inputs,
                targets,
                np.resize(order, (steps, self._windows_per_step)),
            )

    def learn(
        self, chunks: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> dict[str, np.ndarray]:
        """Train for one epoch on texts supplied as ``(ids, offsets)`` chunks.

        Returns the number of tokens that used each weight row, keyed by weight name.
        """
        paths = self.model.tree.split_paths()
        # Realign the arrays: copying a trainer or sending it to a task breaks cache-line alignment.
        tables = self._weights.rows, self._squares
        self._weights.rows, self._squares = np.stack(
            tables, out=_empty_aligned(2, *self._squares.shape)
        )
        counts, batch_size = (
            np.zeros(len(self.model.embeddings), np.int64),
            self._windows_per_step,
        )
        for ids, offsets in chunks:
            inputs, targets = self._examples(ids, offsets)
            counts += np.bincount(targets[targets >= 0], minlength=len(counts))
            order = self._random.permutation(len(targets))
            full_batches, remainder = np.split(
                order, [len(order) - len(order) % batch_size]
            )
            self._steps(paths, inputs, targets, full_batches.reshape(-1, batch_size))
            if len(remainder):
                self._steps(paths, inputs, targets, remainder[None])
        usage = {
            name: np.full(len(getattr(self.model, name)), counts.sum())
            for name in WEIGHT_NAMES
        }
        nodes, _, path_offsets = self.model.tree.paths()
        node_counts = np.bincount(
            nodes, np.repeat(counts, np.diff(path_offsets))
        ).astype(np.int64)
        return usage | {"embeddings": counts, "decisions": node_counts}

    def _examples(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs and targets for each window of the given texts."""
        _, stride, overlap = astuple(self.model.shape)
        inputs, targets, _ = self.model.windows(ids, offsets)
        return sliding_window_view(inputs, overlap + stride)[::stride], targets.reshape(
            -1, stride
        )

    def _steps(
        self,
        paths: SplitPaths,
        inputs: np.ndarray,
        targets: np.ndarray,
        batches: np.ndarray,
    ) -> None:
        """Run one Adagrad step for each row of window indices in ``batches``."""
        weights = self._weights.rows
        squared_grads = self._squares
        weight_rows = _as_row_view(weights)
        squared_grad_rows = _as_row_view(squared_grads)
        with np.errstate(over="ignore"):
            for start in range(0, len(batches), _STEPS_PER_CHUNK):
                chunk = batches[start : start + _STEPS_PER_CHUNK]
                for rows, grads in _iter_gradients(
                    self._weights, paths, inputs[chunk], targets[chunk]
                ):
                    values = squared_grads.take(rows, 0)
                    values += grads * grads
                    squared_grad_rows.put(rows, values.view(squared_grad_rows.dtype))
                    grads /= np.sqrt(values, out=values)
                    grads *= self._learning_rate
                    grads += weights.take(rows, 0, values, "clip")
                    weight_rows.put(rows, grads.view(weight_rows.dtype))


def compute_gradients(
    model: AttentionModel, paths: SplitPaths, inputs: np.ndarray, targets: np.ndarray
) -> dict[str, tuple]:
    """Return the rows a batch uses and their log-likelihood gradients, keyed by weight name."""
    table = WeightTable(model)
    with np.errstate(over="ignore"):
        ((rows, grads),) = _iter_gradients(table, paths, inputs[None], targets[None])
    table.rows[rows] = grads
    nodes = rows - table.starts["decisions"]
    used = {
        "embeddings": rows[rows < len(model.embeddings)],
        "decisions": nodes[nodes >= 0],
    }
    return {
        name: (used.get(name, ...), table.part(name)[used.get(name, ...)])
        for name in WEIGHT_NAMES
    }


class _RowUsage(NamedTuple):
    """The weight ``rows`` a batch reads: input embeddings, attention weights and tree nodes.

    Each distinct row accumulates its gradient at one position, listed in ``staying``. Gradients at
    the duplicate positions ``moving`` are added to the corresponding positions in ``homes``.
    """

    rows: np.ndarray
    staying: np.ndarray
    moving: np.ndarray
    homes: np.ndarray


def _iter_row_usage(
    table: WeightTable, inputs: np.ndarray, tiles: list[TokenTiles]
) -> Iterator[_RowUsage]:
    first_node = table.starts["decisions"]
    position_by_row = np.empty(len(table.rows), np.intp)
    attention_rows = np.arange(table.starts["matching"], first_node)
    for ids, batch_tiles in zip(inputs, tiles):
        nodes = batch_tiles.nodes.ravel()
        rows = np.concatenate(
            [ids.ravel(), attention_rows, nodes + first_node * (nodes >= 0)]
        )
        positions = (rows >= 0).nonzero()[0]
        used_rows = rows.take(positions)
        position_by_row[used_rows] = positions
        dest_idx = position_by_row.take(used_rows)
        is_dup = dest_idx != positions
        yield _RowUsage(
            rows,
            positions.compress(~is_dup),
            positions.compress(is_dup),
            dest_idx.compress(is_dup),
        )


def _iter_gradients(
    table: WeightTable, paths: SplitPaths, inputs: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct weight rows each batch uses and their log-likelihood gradients.

    Weights are read lazily, so each batch sees earlier updates to the table. All batches share a
    few buffers, in which gradients overwrite the weights, so that a step fits in the CPU cache.
    """
    (width, stride, overlap), (_, num_windows, length) = (
        astuple(table.shape),
        inputs.shape,
    )
    tiles = paths.tiles(targets.reshape(len(targets), -1))
    usages = list(_iter_row_usage(table, inputs, tiles))
    num_slots = num_windows * stride

    def by_window(rows: np.ndarray) -> np.ndarray:
        return rows.reshape(num_windows, -1, rows.shape[-1])

    row_buffer = _empty_aligned(max(len(usage.rows) for usage in usages), width)
    split_points = np.cumsum([num_windows * length, width, width, -(-length // width)])
    embedded, query_proj, value_proj, position_bias, node_weights = np.split(
        row_buffer, split_points
    )
    embedded = by_window(embedded)
    position_bias = position_bias.ravel()[:length]
    query_inputs, queries, context, states = _empty_aligned(4, num_slots, width)
    keys = _empty_aligned(num_windows, width, length)
    flat_attention = _empty_aligned(num_slots, length)
    max_dim = max(width, length, *(batch_tiles.nodes.shape[1] for batch_tiles in tiles))
    scratch = _empty_aligned(2, max(tiles[0].slots.size * max_dim, embedded.size))
    grad_scores, totals = (
        _reshape_buffer(buffer, num_slots, length) for buffer in scratch
    )
    grad_queries = _reshape_buffer(scratch[1], num_slots, width)
    grad_keys = _reshape_buffer(scratch[1], *embedded.shape)
    grad_context = _empty_aligned(num_slots, width)
    attention = by_window(flat_attention)
    # For short rows, multiplying by a matrix of ones is faster than summing and broadcasting.
    ones = np.ones((max(width, length, num_windows), length), np.float32)
    distance_one_hot = np.float32(
        _relative_distances(table.shape).ravel() == np.arange(length)[:, None]
    )
    # Viewing the buffer as complex numbers adds two columns per operation.
    sums = row_buffer.view(np.complex64) if width % 2 == 0 else row_buffer
    flat_idx = np.arange(sums.size).reshape(sums.shape)

    for batch_tiles, (rows, unique_idx, duplicate_idx, dest_idx) in zip(tiles, usages):
        table.rows.take(rows, 0, row_buffer[: len(rows)], "clip")
        by_window(query_inputs)[:], keys[:] = embedded[:, overlap:], embedded.mT
        np.matmul(query_inputs, query_proj, out=queries)
        _clipped_exp(np.matmul(by_window(queries), keys, out=attention))
        attention *= (np.exp(position_bias) @ distance_one_hot).reshape(stride, length)
        flat_attention /= np.matmul(flat_attention, ones[:length], out=totals)
        np.matmul(attention, embedded, out=by_window(context))
        np.matmul(context, value_proj, out=states)
        states += query_inputs
        states[:, -1] = 1

        grad_states = _compute_decision_gradients(
            node_weights[: batch_tiles.nodes.size], states, batch_tiles, scratch
        )
        grad_states[:, -1] = 0
        np.matmul(grad_states, value_proj.T.copy(), out=grad_context)
        np.matmul(context.T, grad_states, out=value_proj)
        np.matmul(by_window(grad_context), keys, out=by_window(grad_scores))
        context *= grad_context
        grad_scores -= np.matmul(context, ones[:width], out=totals)
        grad_scores *= flat_attention
        np.matmul(
            distance_one_hot,
            ones[:num_windows, 0] @ grad_scores.reshape(num_windows, -1),
            out=position_bias,
        )
        np.matmul(by_window(grad_scores), embedded, out=by_window(grad_queries))
        grad_states += np.matmul(grad_queries, query_proj.T.copy(), out=context)
        np.matmul(query_inputs.T, grad_queries, out=query_proj)
        np.matmul(attention.mT, by_window(grad_context), out=embedded)
        embedded += np.matmul(
            by_window(grad_scores).mT, by_window(queries), out=grad_keys
        )
        grad_keys[:, :overlap], grad_keys[:, overlap:] = 0, by_window(grad_states)
        embedded += grad_keys

        np.add.at(
            sums.ravel(),
            flat_idx.take(dest_idx, 0).ravel(),
            sums.take(duplicate_idx, 0).ravel(),
        )
        yield rows.take(unique_idx), row_buffer.take(unique_idx, 0)


def _compute_decision_gradients(
    node_weights: np.ndarray, states: np.ndarray, tiles: TokenTiles, scratch: np.ndarray
) -> np.ndarray:
    """Overwrite ``node_weights`` and ``states`` with their gradients and return ``states``."""
    num_tiles, num_nodes, num_tokens = tiles.sides.shape
    tile_weights = node_weights.reshape(num_tiles, num_nodes, -1)
    width = states.shape[1]
    odds = _reshape_buffer(scratch[0], num_tiles, num_nodes, num_tokens)
    sides = _reshape_buffer(scratch[1], num_tiles, num_nodes, num_tokens)
    tile_states = _reshape_buffer(scratch[1], num_tiles, num_tokens, width)
    tile_states_t = tile_states.reshape(num_tiles, width, num_tokens)
    tile_states_t[:] = states.take(
        tiles.slots, 0, _reshape_buffer(scratch[0], *tile_states.shape), "clip"
    ).mT
    np.matmul(tile_weights, tile_states_t, out=odds)
    sides[:] = tiles.sides
    odds *= sides
    np.exp(odds, out=odds)
    odds += 1
    grad_logits = np.divide(sides, odds, out=odds)
    grad_states = grad_logits.mT @ tile_weights
    np.matmul(
        grad_logits, states.take(tiles.slots, 0, tile_states, "clip"), out=tile_weights
    )
    return grad_states.reshape(-1, width).take(
        tiles.places[: len(states)], 0, states, "clip"
    )


def _init_model(
    counts: np.ndarray, shape: ModelShape, rng: np.random.Generator
) -> AttentionModel:
    """Initialise a model that approximates the unigram distribution of ``counts``."""
    tree = CodeTree.from_counts(counts)
    nodes, sides, offsets = tree.paths()
    leaf_counts = np.repeat(counts, np.diff(offsets))
    right, left = (
        np.bincount(nodes, leaf_counts * (sides == side)) for side in (1, -1)
    )
    # Zero node weights would backpropagate no gradient to the attention layer in the first step.
    embeddings, query_proj, value_proj, node_weights = (
        0.1 * rng.standard_normal((num_rows, shape.width), np.float32)
        for num_rows in (len(counts), shape.width, shape.width, len(counts) - 1)
    )
    node_weights *= 0.1
    node_weights[:, -1] = np.log(right / left)
    position_bias = -np.log1p(np.arange(shape.overlap + shape.stride, dtype=np.float32))
    return AttentionModel(
        shape, tree, embeddings, query_proj, value_proj, position_bias, node_weights
    )


def _relative_distances(shape: ModelShape) -> np.ndarray:
    """Return query position minus key position for every pair in a window."""
    positions = np.arange(shape.overlap + shape.stride)
    return positions[shape.overlap :, None] - positions


@cache
def _build_branch_patterns() -> np.ndarray:
    """Build a lookup table of branch signs, indexed by a tile's token count before each span bound."""
    past_bound = np.int8(
        np.arange(_TILE_TOKENS) >= np.arange(_TILE_TOKENS + 1)[:, None]
    )
    return (2 * past_bound[:, None] - past_bound[:, None, None] - past_bound).reshape(
        -1, _TILE_TOKENS
    )


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores in place, clipping them to prevent overflow and underflow."""
    if max(scores.max(initial=0), -scores.min(initial=0)) > _MAX_SCORE:
        scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
    return np.exp(scores, out=scores)


def _empty_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialised float32 array aligned to a 64-byte cache line."""
    buffer = np.empty(math.prod(shape) + 16, np.float32)
    return _reshape_buffer(buffer[-buffer.ctypes.data % 64 // 4 :], *shape)


def _reshape_buffer(buffer: np.ndarray, *shape: int) -> np.ndarray:
    """Return a view of the leading elements of a flat buffer with the given shape."""
    return buffer[: math.prod(shape)].reshape(shape)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so that each row is copied in one operation."""
    return np.frombuffer(
        matrix, (np.void, matrix.itemsize * math.prod(matrix.shape[1:]))
    )
