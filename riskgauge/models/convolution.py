"""NumPy implementation of a small convolutional text classifier that runs within a single task.

Each token is represented by the sum of its subword and position embeddings. A 1D convolution is
followed by max-over-time pooling and a linear layer that produces the logits (Kim, 2014,
"Convolutional Neural Networks for Sentence Classification"). Texts are concatenated rather than
padded to a common length, so a text's logits do not depend on the other texts in its batch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Embedding index shared by all out-of-vocabulary subwords.
UNKNOWN = 0

_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
# Adam epsilon. Damping small gradients keeps a rare subword from overfitting to one wrong label.
_SMALL_GRADIENT = 1e-3


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    The vocabulary contains subwords that occur at least ``min_count`` times. Texts are split into
    shards of about ``shard_rows``. In each of the ``passes``, every shard trains on all its texts
    for at least ``min_steps``, and the shards' updates are averaged. ``dropout`` is the fraction of
    tokens masked as unknown. ``smoothing`` sets label smoothing, as annotations can be wrong.
    """

    dimensions: int = 24
    window: int = 3
    filters: int = 48
    min_count: int = 2
    shard_rows: int = 4096
    passes: int = 6
    min_steps: int = 60
    batch_rows: int = 32
    learning_rate: float = 0.01
    weight_decay: float = 1.0
    dropout: float = 0.2
    smoothing: float = 0.05
    seed: int = 42


class Texts(NamedTuple):
    """A ragged batch of texts, stored as concatenated token IDs and per-text lengths."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> "Texts":
        """Build a batch from an Arrow column with one token list per text."""
        return cls(
            np.asarray(token_lists.flatten()), np.asarray(token_lists.value_lengths())
        )

    def starts(self) -> np.ndarray:
        """Return the start offset of each text."""
        return self.lengths.cumsum() - self.lengths

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each token within its text."""
        return np.arange(self.lengths.sum()) - np.repeat(self.starts(), self.lengths)

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices."""
        subset = Texts(self.tokens, self.lengths[indices])
        token_indices = (
            np.repeat(self.starts()[indices], subset.lengths) + subset.positions()
        )
        return subset._replace(tokens=self.tokens[token_indices])


class Weights(NamedTuple):
    """Network parameters. ``filters`` has shape (window, dimensions, filters)."""

    subwords: np.ndarray
    positions: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        num_positions: int,
        num_classes: int,
        settings: NetworkSettings,
    ) -> "Weights":
        """Initialize small random weights, determined only by the sizes and the seed."""
        rng = np.random.default_rng(settings.seed)
        dim = settings.dimensions
        kernel_shape = settings.window, dim
        return cls(
            subwords=rng.normal(0, 0.03, (vocab_size, dim)),
            positions=np.zeros((num_positions, dim)),
            filters=rng.normal(
                0, math.prod(kernel_shape) ** -0.5, (*kernel_shape, settings.filters)
            ),
            filter_bias=np.zeros(settings.filters),
            output=rng.normal(
                0, settings.filters**-0.5, (settings.filters, num_classes)
            ),
            output_bias=np.zeros(num_classes),
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector, starting with the subword embeddings."""
        return np.concatenate([param.ravel() for param in self])

    def shaped(self, vector: np.ndarray) -> "Weights":
        """Unflatten ``vector`` into views with the same shapes as these weights."""
        chunks = np.split(vector, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def logits(self, texts: Texts) -> np.ndarray:
        """Return logits of shape (texts, classes). An empty text gets the output biases."""
        return self._forward(texts)[-1]

    def gradient(self, texts: Texts, targets: np.ndarray) -> "Weights":
        """Return the mean cross-entropy gradient for ``targets`` of shape (texts, classes)."""
        window_idx, windows, conv_out, pooled, logits = self._forward(texts)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(targets)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        text_idx = np.repeat(np.arange(len(targets)), texts.lengths)
        grad_conv = grad_pooled[text_idx] * (conv_out == pooled[text_idx])

        grad_padded = np.zeros((window_idx.max(initial=0) + 1, self.subwords.shape[1]))
        for offset, filters in enumerate(self.filters):
            grad_padded[window_idx[:, offset]] += grad_conv @ filters.T
        grad_tokens = grad_padded[window_idx[:, len(self.filters) // 2]]
        return Weights(
            subwords=_summed(grad_tokens, texts.tokens, len(self.subwords)),
            positions=_summed(grad_tokens, texts.positions(), len(self.positions)),
            filters=np.tensordot(windows, grad_conv, (0, 0)),
            filter_bias=grad_conv.sum(axis=0),
            output=pooled.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    def token_effects(self, texts: Texts, direction: np.ndarray) -> np.ndarray:
        """Return each token's contribution to ``logits @ direction``, excluding the output biases.

        A filter contributes only through its max-pooled window, the first one on ties. That
        activation is a sum over the window's tokens, with the filter bias assigned to the center.
        """
        window_idx, windows, conv_out, pooled, _ = self._forward(texts)
        text_idx = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
        tokens, filters = np.nonzero(conv_out == pooled[text_idx])
        _, first = np.unique(
            text_idx[tokens] * len(self.filter_bias) + filters, return_index=True
        )
        tokens = tokens[first]
        filters = filters[first]
        center = len(self.filters) // 2
        effects = np.einsum("nwd,wdn->nw", windows[tokens], self.filters[:, :, filters])
        effects[:, center] += self.filter_bias[filters]
        effects *= (self.output @ direction)[filters, None]
        totals = np.bincount(
            window_idx[tokens].ravel(), effects.ravel(), window_idx.max(initial=0) + 1
        )
        return totals[window_idx[:, center]]

    def _forward(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return window indices, window embeddings, convolution output, pooled output, logits."""
        window = len(self.filters)
        n_texts = len(texts.lengths)
        # Zero-pad between texts so that no window overlaps an adjacent text.
        starts = np.arange(len(texts.tokens)) + np.repeat(
            np.arange(n_texts) * window, texts.lengths
        )
        window_idx = starts[:, None] + np.arange(window)
        padded = np.zeros((len(starts) + n_texts * window, self.subwords.shape[1]))
        embeddings = self.subwords[texts.tokens] + self.positions[texts.positions()]
        padded[window_idx[:, window // 2]] = embeddings
        windows = padded[window_idx]
        conv_out = np.tensordot(windows, self.filters) + self.filter_bias
        pooled = np.zeros((n_texts, len(self.filter_bias)))
        non_empty = texts.lengths > 0
        pooled[non_empty] = np.maximum.reduceat(
            conv_out, texts.starts()[non_empty]
        ).clip(0)
        return (
            window_idx,
            windows,
            conv_out,
            pooled,
            pooled @ self.output + self.output_bias,
        )


def train_shard(
    init_weights: Weights,
    texts: Texts,
    labels: np.ndarray,
    epoch: int,
    settings: NetworkSettings,
) -> tuple[np.ndarray, Weights]:
    """Run :func:`run_adam_steps` on a shard's vocabulary; return its subword IDs and the weights.

    Unused embeddings have no gradient, so excluding them only reduces the cost of a step.
    """
    subword_ids = np.union1d(UNKNOWN, texts.tokens)
    reindexed_texts = texts._replace(tokens=np.searchsorted(subword_ids, texts.tokens))
    shard_weights = init_weights._replace(subwords=init_weights.subwords[subword_ids])
    return subword_ids, run_adam_steps(
        shard_weights, reindexed_texts, labels, epoch, settings
    )


def run_adam_steps(
    init_weights: Weights,
    texts: Texts,
    labels: np.ndarray,
    epoch: int,
    settings: NetworkSettings,
) -> Weights:
    """Train one shard for one pass with AdamW, decaying the learning rate to zero across passes."""
    rng = np.random.default_rng([settings.seed, epoch])
    n_classes = len(init_weights.output_bias)
    targets = (
        np.eye(n_classes)[labels] * (1 - settings.smoothing)
        + settings.smoothing / n_classes
    )
    steps = max(settings.min_steps, math.ceil(len(labels) / settings.batch_rows))
    weights = init_weights.shaped(params := init_weights.flat())
    first_moment, second_moment = np.zeros((2, len(params)))
    for step, batch in enumerate(
        islice(_iter_minibatches(len(labels), settings, rng), steps), 1
    ):
        tokens, lengths = texts.take(batch)
        masked_tokens = np.where(
            rng.random(len(tokens)) < settings.dropout, UNKNOWN, tokens
        )
        gradient = weights.gradient(
            Texts(masked_tokens, lengths), targets[batch]
        ).flat()
        first_moment += (gradient - first_moment) * (
            (1 - _MOMENTUM) / (1 - _MOMENTUM**step)
        )
        ema_weight = (1 - _SQUARE_MOMENTUM) / (1 - _SQUARE_MOMENTUM**step)
        second_moment += (gradient * gradient - second_moment) * ema_weight
        lr = settings.learning_rate * (
            1 - (epoch + (step - 1) / steps) / settings.passes
        )
        update = first_moment / (np.sqrt(second_moment) + _SMALL_GRADIENT)
        params -= lr * (update + settings.weight_decay * params)
    return weights


def _iter_minibatches(
    n_rows: int, settings: NetworkSettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(n_rows), math.ceil(n_rows / settings.batch_rows)
        )


def _summed(values: np.ndarray, row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add ``values`` at ``row_indices`` into a matrix with ``n_rows`` rows."""
    n_cols = values.shape[1]
    flat_idx = row_indices[:, None] * n_cols + np.arange(n_cols)
    return np.bincount(flat_idx.ravel(), values.ravel(), n_rows * n_cols).reshape(
        n_rows, n_cols
    )
