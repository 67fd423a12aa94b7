"""Support vector machine with a gap-weighted subsequence kernel and Nyström approximation.

Strings are similar if they share three-character subsequences, with a weight that decays with gap
size (Lodhi et al., 2002, "Text Classification using String Kernels"). Gaps are bounded, as in the
restricted kernel of Leslie and Kuang (2004). An inserted character therefore weakens a match but
does not break it. The model is linear in the kernel values of a few landmarks (Williams and Seeger,
2001), so it reduces to one weight per subsequence, and the cost of scoring a string is independent
of the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskgauge.llm.arrays import lookup_sorted, sizes_to_offsets, concat_ranges
from riskgauge.llm.words import Spans, to_code_points

GAP_DECAY = 0.7
# Maximum total number of characters that a subsequence may skip.
MAX_GAP = 2
# Longer words are split into sliding windows of this length with 50% overlap.
MAX_LENGTH = 24

# Digits and a-z get one symbol each, other letters share 64 buckets, and one marks word boundaries.
BOUNDARY_SYMBOL = 100
ALPHABET_SIZE = BOUNDARY_SYMBOL + 1
_SUBSEQUENCES_PER_BATCH = 2**17


class Spellings(NamedTuple):
    """Possibly overlapping spans of ``symbols``, each implicitly padded with boundary symbols."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Spellings"]) -> "Spellings":
        """Concatenate the spans of all parts into a new contiguous buffer."""
        symbols = [
            part.symbols[concat_ranges(part.starts, part.lengths)] for part in parts
        ]
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(np.concatenate(symbols), sizes_to_offsets(lengths)[:-1], lengths)

    @property
    def size(self) -> int:
        """The number of spans."""
        return len(self.starts)

    def take(self, indices: np.ndarray | slice) -> "Spellings":
        """Return the spans at the given indices."""
        return Spellings(self.symbols, self.starts[indices], self.lengths[indices])

    def hashes(self) -> np.ndarray:
        """Return a hash of each span's symbols."""
        ends = self.starts + self.lengths
        return Spans(self.symbols, self.starts, ends, np.array([0, self.size])).hashes()

    def blocks(self) -> Iterator[tuple[np.ndarray, "_Shape", np.ndarray]]:
        """Yield batches of equal-length spans as ``(indices, shape, symbols[position, span])``."""
        for length in np.flatnonzero(np.bincount(self.lengths[self.lengths > 0])):
            shape = _Shape(length + 2)
            rows = np.flatnonzero(self.lengths == length)
            batch_size = _SUBSEQUENCES_PER_BATCH // len(shape.weights)
            for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
                padded = np.full((length + 2, len(batch)), BOUNDARY_SYMBOL, np.int32)
                padded[1:-1] = self.symbols.take(
                    self.starts[batch] + np.arange(length)[:, None]
                )
                yield batch, shape, padded


def encode_spellings(words: pa.Array) -> tuple[Spellings, np.ndarray]:
    """Return each word's lowercased letters and digits as symbols, and its number of windows."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    chars, offsets = to_code_points(normalized)
    symbols = np.where(
        chars > 127, 36 + chars % 64, chars - np.where(chars > 96, 87, 48)
    )
    stride = MAX_LENGTH // 2
    n_windows = np.maximum(1, -(-np.diff(offsets) // stride) - 1)
    starts = np.repeat(offsets[:-1], n_windows) + stride * concat_ranges(0, n_windows)
    lengths = np.minimum(np.repeat(offsets[1:], n_windows) - starts, MAX_LENGTH)
    return Spellings(symbols.astype(np.uint8), starts, lengths), n_windows


def compute_kernel(words: Spellings, landmarks: Spellings) -> np.ndarray:
    """Return the normalized kernel matrix of words against landmarks, with values in [0, 1]."""
    vocab = np.unique(
        np.concatenate([s.keys(x).ravel() for _, s, x in landmarks.blocks()])
    )

    def embed(spellings: Spellings) -> np.ndarray:
        vectors = np.zeros((spellings.size, len(vocab)), np.float32)
        for rows, shape, symbols in spellings.blocks():
            cols, found = lookup_sorted(vocab, shape.keys(symbols))
            values = shape.weights[:, None] / shape.norms(symbols)
            np.add.at(vectors.ravel(), (rows * len(vocab) + cols)[found], values[found])
        return vectors

    basis = embed(landmarks).T
    batches = np.split(np.arange(words.size), range(512, words.size, 512))
    return np.vstack([embed(words.take(batch)) @ basis for batch in batches]).astype(
        float
    )


class KernelSvm(NamedTuple):
    """A fitted SVM whose margin is ``bias`` plus a weighted sum of landmark kernel values."""

    landmarks: Spellings
    weights: np.ndarray
    bias: float

    def fold(self) -> np.ndarray:
        """Return a lookup table of subsequence weights, summed over the landmarks."""
        table = np.zeros(ALPHABET_SIZE**3, np.float32)
        for rows, shape, symbols in self.landmarks.blocks():
            values = shape.weights[:, None] * (
                self.weights[rows] / shape.norms(symbols)
            )
            np.add.at(table, shape.keys(symbols), values)
        return table

    def margins(
        self, words: Spellings, table: np.ndarray, floor: float = -1.0
    ) -> np.ndarray:
        """Return each string's margin, clipped below at ``floor``, using the :meth:`fold` table."""
        margins = np.full(words.size, max(self.bias, floor))
        for rows, shape, symbols in words.blocks():
            sums = np.einsum("s,sw->w", shape.weights, table.take(shape.keys(symbols)))
            # A string without repeats has the minimum norm; use that bound to skip most norms.
            upper_bound = self.bias + np.maximum(sums, 0) / np.linalg.norm(
                shape.weights
            )
            candidates = np.flatnonzero(upper_bound > floor)
            margins[rows] = floor
            margins[rows[candidates]] = self.bias + sums[candidates] / shape.norms(
                symbols[:, candidates]
            )
        return np.maximum(margins, floor)


def fit_svm(
    words: Spellings,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: Spellings,
) -> KernelSvm:
    """Fit an SVM to labels of 1 or -1 by Newton's method on the weighted squared hinge loss."""
    # Add a small ridge term so that near-duplicate landmarks do not make the matrix singular.
    gram = compute_kernel(landmarks, landmarks) + 1e-4 * np.eye(landmarks.size)
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    features = np.column_stack(
        [compute_kernel(words, landmarks) @ whitening, np.ones(len(labels))]
    )
    # Regularize the bias toward -1 so that a word unlike any other lies on the negative margin.
    targets = labels + 1
    active = np.ones(len(labels), bool)
    for _ in range(50):
        weighted = features[active].T * sample_weights[active]
        hessian = weighted @ features[active] + np.eye(features.shape[1])
        coef = np.linalg.solve(hessian, weighted @ targets[active])
        prev_active = active
        active = labels * (features @ coef - 1) < 1
        if (prev_active == active).all():
            break
    return KernelSvm(landmarks, whitening @ coef[:-1], coef[-1] - 1)


class _Shape:
    """Positions and gap weights of the three-symbol subsequences for a given word length."""

    def __init__(self, length: int):
        steps = product(range(length), range(1, MAX_GAP + 2), range(2, MAX_GAP + 3))
        positions = [
            (i, i + mid, i + last) for i, mid, last in steps if mid < last < length - i
        ]
        self._picks = np.array(positions).T
        self.weights = (GAP_DECAY ** (self._picks[2] - self._picks[0] - 2)).astype(
            np.float32
        )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Encode each subsequence of each word as an integer key."""
        first, middle, last = self._picks
        keys = (symbols * ALPHABET_SIZE**2)[first]
        keys += (symbols * ALPHABET_SIZE)[middle]
        keys += symbols[last]
        return keys

    def norms(self, symbols: np.ndarray) -> np.ndarray:
        """Return each word's feature-space norm, the square root of its kernel with itself."""
        n_subseqs = len(self.weights)
        packed = np.sort(
            self.keys(symbols).T * n_subseqs + np.arange(n_subseqs, dtype=np.int32)
        )
        keys, subseq_idx = np.divmod(packed, n_subseqs)
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        totals = np.add.reduceat(self.weights.take(subseq_idx).ravel(), run_starts)
        return np.sqrt(np.bincount(run_starts // n_subseqs, totals * totals, len(keys)))
