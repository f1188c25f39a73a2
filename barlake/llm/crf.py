"""A linear-chain conditional random field. Tag 0 means "outside of any span"."""

import numpy as np


def crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood of `tags` using forward-backward.

    `scores` has shape (time, tags, batch) and `tags` has shape (time, batch). `transitions[a, b]`
    is the transition score from tag a to tag b.
    """
    exp_scores = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    alpha[0] = _normalize(exp_scores[0])
    for step in range(1, len(exp_scores)):
        alpha[step] = _normalize(
            exp_scores[step] * (exp_transitions.T @ alpha[step - 1])
        )
        beta[-step - 1] = _normalize(
            exp_transitions @ (exp_scores[-step] * beta[-step])
        )

    weighted_beta = (exp_scores * beta)[1:]
    weighted_beta /= ((exp_transitions.T @ alpha[:-1]) * weighted_beta).sum(
        axis=1, keepdims=True
    )
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    expected_counts = exp_transitions * (alpha[:-1] @ weighted_beta.swapaxes(1, 2)).sum(
        axis=0
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    grad_scores = _normalize(alpha * beta) - one_hot
    return grad_scores.astype(scores.dtype), (expected_counts - observed_counts).astype(
        scores.dtype
    )


def local_gradients(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Compute per-position cross-entropy gradients, ignoring transitions."""
    probs = _normalize(np.exp(scores - scores.max(axis=1, keepdims=True)))
    return probs - (tags[:, None] == np.arange(scores.shape[1])[:, None])


def ambiguous_positions(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a (time, batch) mask of positions where the best path may have a nonzero tag.

    `scores` has shape (time, tags, batch). At all other positions, tag 0's margin exceeds any gain
    from the incoming and outgoing transitions, so every optimal path uses it. The segments between
    those positions can be decoded independently without affecting the result.
    """
    incoming_gain = (transitions - transitions[:, :1]).max(axis=0)
    outgoing_gain = (transitions - transitions[:1]).max(axis=1)
    return (scores + (incoming_gain + outgoing_gain)[:, None])[:, 1:].max(
        axis=1
    ) >= scores[:, 0]


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode consecutive segments of (position, tags) scores, each surrounded by tag 0."""
    lengths = np.diff(starts, append=len(scores))
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = scores[starts] + transitions[0].astype(float)
    backpointers = np.zeros(scores.shape, np.int8)
    for step, count in enumerate(active_counts[1:], 1):
        candidates = best_scores[:count, :, None] + transitions
        positions = starts[:count] + step
        backpointers[positions] = candidates.argmax(axis=1)
        best_scores[:count] = candidates.max(axis=1) + scores[positions]

    tags = np.empty(len(scores), np.int8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        positions = starts[:count] + step
        tags[positions] = current_tags[:count]
        current_tags[:count] = backpointers[positions, current_tags[:count]]
    return tags


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-2, keepdims=True)
