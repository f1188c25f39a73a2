import itertools

import numpy as np
import pytest

from barlake.llm.crf import viterbi_decode, crf_gradients, ambiguous_positions
from barlake.llm.lstm import lstm_backward, lstm_forward, init_lstm_weights
from barlake.llm.words import find_run_starts


def numeric_gradient(loss_fn, values: np.ndarray) -> np.ndarray:
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        step = np.zeros_like(values)
        step[index] = 1e-6
        gradient[index] = (loss_fn(values + step) - loss_fn(values - step)) / 2e-6
    return gradient


def path_score(scores: np.ndarray, transitions: np.ndarray, path) -> float:
    return scores[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()


def test_lstm_gradients_and_padding():
    rng = np.random.default_rng(0)
    weights = init_lstm_weights(rng, 2, 3).astype(float)
    inputs = rng.normal(size=(4, 2, 2))
    grad_states = rng.normal(size=(4, 6, 2))
    mask = np.array([[1, 1], [1, 1], [1, 0], [1, 0]], float)
    cache = []
    states = lstm_forward(weights, inputs, mask, cache)
    grad_weights, grad_inputs = lstm_backward(weights, cache, grad_states)

    def loss(weights, inputs) -> float:
        return (lstm_forward(weights, inputs, mask) * grad_states).sum()

    assert np.allclose(
        grad_weights, numeric_gradient(lambda w: loss(w, inputs), weights), atol=1e-6
    )
    assert np.allclose(
        grad_inputs, numeric_gradient(lambda x: loss(weights, x), inputs), atol=1e-6
    )
    assert np.allclose(states[:2, :, 1:], lstm_forward(weights, inputs[:2, :, 1:]))


def test_crf_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    tags = [0, 2, 2, 1]

    def loss(scores, transitions) -> float:
        path_scores = [
            path_score(scores, transitions, list(p))
            for p in itertools.product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(scores, transitions, tags)

    grad_scores, grad_transitions = crf_gradients(
        scores[:, :, None], transitions, np.array(tags)[:, None]
    )
    assert np.allclose(
        grad_scores[:, :, 0], numeric_gradient(lambda s: loss(s, transitions), scores)
    )
    assert np.allclose(
        grad_transitions, numeric_gradient(lambda t: loss(scores, t), transitions)
    )


@pytest.mark.parametrize("seed", range(12))
def test_decoding_only_ambiguous_positions_finds_optimal_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(7, 3)) * 2 + [2, 0, 0]
    transitions = rng.uniform(-1, 1, (3, 3))
    positions = np.flatnonzero(ambiguous_positions(scores[:, :, None], transitions))
    decoded = np.zeros(7, int)
    decoded[positions] = viterbi_decode(
        scores[positions],
        find_run_starts(positions - np.arange(len(positions))),
        transitions,
    )

    padded = np.pad(scores, ((1, 1), (0, 0)))
    paths = itertools.product(range(3), repeat=7)
    assert tuple(decoded) == max(
        paths, key=lambda path: path_score(padded, transitions, [0, *path, 0])
    )
