from itertools import pairwise, product

import numpy as np
import pytest

from riskgauge.llm.arrays import sizes_to_offsets
from riskgauge.llm.chain_crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    TAGS,
    LinearChainCRF,
    fit_crf,
    log_loss,
    viterbi,
)

N_FEATURES = 7


def random_case(seed, lengths, lean=0.0):
    rng = np.random.default_rng(seed)
    weights = rng.normal(lean, 1.5, (len(TAGS), N_FEATURES)) * [[0], [1], [1]]
    model = LinearChainCRF(weights, rng.normal(size=(len(TAGS), len(TAGS))))
    return (
        model,
        rng.integers(N_FEATURES, size=(2, sum(lengths))),
        sizes_to_offsets(lengths),
    )


def path_score(model, features, tags):
    transition_score = sum(
        model.transitions[pair] for pair in pairwise((OUTSIDE, *tags, OUTSIDE))
    )
    return transition_score + sum(
        model.weights[tag, feature_ids].sum()
        for tag, feature_ids in zip(tags, features.T)
    )


@pytest.mark.parametrize("seed", range(10))
def test_decode_and_log_loss_match_brute_force(seed):
    model, features, offsets = random_case(seed, [3, 0, 6, 1, 4, 0])
    gold_tags = np.random.default_rng(seed).integers(len(TAGS), size=offsets[-1])
    best_tags, loss = [], 0.0
    for start, end in pairwise(offsets):
        paths = product(TAGS, repeat=end - start)
        scores = {
            tags: path_score(model, features[:, start:end], tags) for tags in paths
        }
        best_tags += max(scores, key=scores.get)
        loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(gold_tags[start:end])]
        )
    assert model.decode(features, offsets).tolist() == best_tags
    assert log_loss(model, features, gold_tags, offsets)[0] == pytest.approx(loss)


@pytest.mark.parametrize("seed", range(20))
def test_pruned_decoding_matches_full_viterbi_score(seed):
    model, features, offsets = random_case(seed, [400, 1, 0, 250], lean=-1.5)
    full_tags = viterbi(model.emissions(features), model.transitions, offsets)
    pruned_tags = model.decode(features, offsets)
    for chain in map(slice, offsets, offsets[1:]):
        actual, expected = (
            path_score(model, features[:, chain], t[chain])
            for t in (pruned_tags, full_tags)
        )
        assert actual == pytest.approx(expected, abs=1e-9)


def test_gradient_matches_finite_differences():
    model, features, offsets = random_case(1, [5, 2, 0, 9])
    data = features, np.random.default_rng(1).integers(len(TAGS), size=16), offsets
    loss, gradient = log_loss(model, *data)
    pairs = (model.weights[1:], gradient.weights[1:]), (
        model.transitions,
        gradient.transitions,
    )
    for params, grads in pairs:
        for idx in np.ndindex(params.shape):
            params[idx] += 1e-6
            numeric_grad = (log_loss(model, *data)[0] - loss) / 1e-6
            params[idx] -= 1e-6
            assert numeric_grad == pytest.approx(grads[idx], abs=1e-4)


def test_transitions_disambiguate_tokens_with_identical_features():
    outside_feature, begin_feature, ambiguous = range(3)
    features = np.array(
        [
            [
                outside_feature,
                ambiguous,
                begin_feature,
                ambiguous,
                ambiguous,
                outside_feature,
            ]
            * 30
        ]
    )
    tags = np.array([OUTSIDE, OUTSIDE, BEGIN, INSIDE, INSIDE, OUTSIDE] * 30)
    offsets = sizes_to_offsets([6] * 30)
    model = fit_crf(features, tags, offsets, n_features=3, ridge=0.1, max_steps=50)
    assert (model.decode(features, offsets) == tags).all()
