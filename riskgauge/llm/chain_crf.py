"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging.

The score of a tag sequence is the sum of its token feature weights and transition weights
(Lafferty et al., 2001). Weights are relative to the *outside* tag, which also serves as the start
and end state. Sequences are concatenated and processed together, one token position at a time.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from riskgauge.llm.arrays import parent_indices, run_offsets

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)

_ROUNDING_TOLERANCE = 1e-3
_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_CONVERGENCE_TOLERANCE = 1e-4


class LinearChainCRF(NamedTuple):
    """CRF parameters: ``weights[tag, feature]`` and ``transitions[previous_tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute (tag, token) emission scores from a (template, token) array of feature ids."""
        scores = np.zeros((len(TAGS), features.shape[1]))
        for feature_ids in features:
            feature_ids = feature_ids.astype(np.intp, copy=False)
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.weights[tag].take(feature_ids)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best tags for each sequence, identical to a full :func:`viterbi` pass.

        A span on the best path must score higher than tagging its tokens as outside. Prefix sums of
        each token's maximum possible gain identify the tokens that could be in such a span. Few
        qualify, and the search is pruned to those segments.
        """
        emissions = self.emissions(features)
        transitions = self.transitions
        transition_gains = transitions - transitions[OUTSIDE, OUTSIDE]
        max_gains = (emissions + transition_gains.max(axis=0)[:, None])[BEGIN:].max(
            axis=0
        )
        prefix_sums = np.append(0, max_gains.cumsum())
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        is_candidate = (
            max_span_gain + transition_gains[BEGIN:, OUTSIDE].max()
            > -_ROUNDING_TOLERANCE
        )
        tokens = np.flatnonzero(is_candidate)
        sequence_ids = np.searchsorted(offsets, tokens, "right")
        segment_offsets = run_offsets(tokens - np.arange(len(tokens)), sequence_ids)
        tags = np.full(len(is_candidate), OUTSIDE, np.int8)
        tags[tokens] = viterbi(emissions[:, tokens], transitions, segment_offsets)
        return tags


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each sequence, breaking ties by the lower tag."""
    positions = _token_indices_by_position(offsets)
    best_scores = np.empty_like(emissions)
    incoming = transitions[OUTSIDE, :, None]
    for tokens in positions:
        best_scores[:, tokens] = scores = (
            incoming[:, : len(tokens)] + emissions[:, tokens]
        )
        incoming = (scores[:, None] + transitions[:, :, None]).max(axis=0)
    tags = np.empty(emissions.shape[1], np.int8)
    next_tag_buffer = np.full(len(offsets), OUTSIDE)
    for tokens in reversed(positions):
        next_tags = next_tag_buffer[: len(tokens)]
        tags[tokens] = next_tags[:] = (
            best_scores[:, tokens] + transitions[:, next_tags]
        ).argmax(axis=0)
    return tags


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over all sequences.

    Returns the total log partition function, the marginal probability of each tag at each token,
    and the expected count of each transition.
    """
    positions = _token_indices_by_position(offsets)
    max_emissions = emissions.max(axis=0)
    exp_emissions = np.exp(emissions - max_emissions)
    exp_transitions = np.exp(transitions)
    boundary = np.zeros((len(TAGS), len(offsets)))
    boundary[OUTSIDE] = 1
    forward = [boundary]
    log_partition = max_emissions.sum()
    for tokens in positions:
        alpha = (
            exp_transitions.T @ forward[-1][:, : len(tokens)] * exp_emissions[:, tokens]
        )
        log_partition += np.log(alpha.sum(axis=0)).sum()
        forward.append(alpha / alpha.sum(axis=0))

    marginals = np.empty_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    smoothed = boundary.copy()
    num_active = 0
    for tokens, filtered in zip(reversed(positions), reversed(forward)):
        predicted = exp_transitions.T @ filtered
        log_partition += np.log(predicted[OUTSIDE, num_active:]).sum()
        num_active = len(tokens)
        correction = smoothed[:, :num_active] / predicted
        expected_counts += filtered @ correction.T * exp_transitions
        marginals[:, tokens] = smoothed[:, :num_active] = filtered * (
            exp_transitions @ correction
        )
    expected_counts[OUTSIDE] += smoothed[:, :num_active].sum(axis=1)
    return log_partition, marginals, expected_counts


def log_loss(
    model: LinearChainCRF, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> tuple[float, LinearChainCRF]:
    """Return the negative log-likelihood of ``tags`` and its gradient as a ``LinearChainCRF``."""
    emissions = model.emissions(features)
    token_idx = np.arange(len(tags))
    log_partition, grad_emissions, expected_counts = forward_backward(
        emissions, model.transitions, offsets
    )
    boundaries = np.unique(offsets)
    path = np.full(len(tags) + len(boundaries), OUTSIDE)
    path[token_idx + 1 + parent_indices(np.diff(boundaries))] = tags
    observed_counts = np.bincount(
        path[:-1] * len(TAGS) + path[1:], minlength=expected_counts.size
    ).reshape(expected_counts.shape)
    score = (
        emissions[tags, token_idx].sum() + (observed_counts * model.transitions).sum()
    )

    grad_emissions[tags, token_idx] -= 1
    grad_weights = np.zeros_like(model.weights)
    for feature_ids in features:
        for tag in (BEGIN, INSIDE):
            grad_weights[tag] += np.bincount(
                feature_ids, grad_emissions[tag], grad_weights.shape[1]
            )
    return log_partition - score, LinearChainCRF(
        grad_weights, expected_counts - observed_counts
    )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    ridge: float,
    max_steps: int,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood, with an L2 penalty of strength ``ridge`` on all weights."""
    features = features.astype(np.intp)

    def to_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(*np.hsplit(params.reshape(len(TAGS), -1), [n_features]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(to_model(params), features, tags, offsets)
        return (
            loss + ridge * (params * params).sum() / 2,
            np.hstack(gradient).ravel() + ridge * params,
        )

    return to_model(
        _minimize_lbfgs(
            objective, np.zeros(len(TAGS) * (n_features + len(TAGS))), max_steps
        )
    )


def _token_indices_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by position within their sequence, longest sequence first."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    return [
        starts[:num_active] + position
        for position, num_active in enumerate(active_counts)
    ]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.abs(gradient).max() < _CONVERGENCE_TOLERANCE:
            break
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(params + step)
        while not new_value <= value + _SUFFICIENT_DECREASE * (gradient * step).sum():
            step /= 2
            new_value, new_gradient = objective(params + step)
        if value - new_value <= _CONVERGENCE_TOLERANCE**2 * abs(value):
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step * direction).sum() / (step * grad_diff).sum())
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step * grad_diff).sum() / (grad_diff * grad_diff).sum()
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - (grad_diff * direction).sum() / (step * grad_diff).sum()
        )
    return direction
