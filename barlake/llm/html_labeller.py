"""Classify each block of a page as article or boilerplate with a bidirectional LSTM.

A block is represented by its tag path features, a histogram of its hashed words and a few numeric
features. Path embeddings are cumulative sums, so paths may be of any depth. In both training and
inference, both directions run over the whole page without truncation.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barlake.llm.html_blocks import Page
from barlake.llm.html_outline import path_features
from barlake.llm.lstm import (
    Parameters,
    lstm_backward,
    lstm_forward,
    init_lstm_weights,
    random_matrix,
    train,
)
from barlake.llm.words import lengths_to_offsets, hash_words

_WORD_SLOTS, _MEASURES = 32, 6
_INPUTS, _HIDDEN = 24, 16
_INFERENCE_BATCH_BLOCKS = 50_000
_TRAINING_BATCH_BLOCKS = 1_200

# Path features seen on fewer training pages are ignored as unknown, so rare names add no noise.
_MIN_PAGES = 3


class _Features(NamedTuple):
    """Block features for a batch of pages. Each path feature spans the blocks [first, stop)."""

    counts: np.ndarray
    dense: np.ndarray
    mark_slots: np.ndarray
    mark_firsts: np.ndarray
    mark_stops: np.ndarray


@dataclass(frozen=True)
class BlockLabeller:
    slots: Mapping[str, int]
    parameters: Parameters

    def labels(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """Return a boolean mask of the article blocks for each page."""
        predictions = [np.zeros(0, bool)] * len(pages)
        for bucket in _bucket_by_length(pages, _INFERENCE_BATCH_BLOCKS):
            features = _extract_features([pages[index] for index in bucket], self.slots)
            logits = _forward(self.parameters, features)[0]
            labels_by_page = np.split(
                logits > 0, lengths_to_offsets(features.counts)[1:-1]
            )
            for index, labels in zip(bucket, labels_by_page):
                predictions[index] = labels
        return predictions


def train_labeller(
    pages: Sequence[Page], labels: Sequence[list[bool]], steps: int, seed: int = 0
) -> BlockLabeller:
    """Fit the network to labelled pages. With no training data, the model keeps every block."""
    rng = np.random.default_rng(seed)
    page_counts = Counter(
        name for page in pages for name in {span.name for span in path_features(page)}
    )
    vocabulary = sorted(
        name for name, count in page_counts.items() if count >= _MIN_PAGES
    )
    slots = {name: slot for slot, name in enumerate(vocabulary)}
    batches = [
        (
            _extract_features([pages[i] for i in bucket], slots),
            np.concatenate([labels[i] for i in bucket]),
        )
        for bucket in _bucket_by_length(pages, _TRAINING_BATCH_BLOCKS)
    ]
    parameters = {
        "marks": np.zeros((len(slots), _INPUTS), np.float32),
        "dense": random_matrix(rng, _INPUTS, _WORD_SLOTS + _MEASURES),
        "lstm": init_lstm_weights(rng, _INPUTS, _HIDDEN),
        "output": np.zeros(2 * _HIDDEN, np.float32),
        "bias": np.full(1, 0.1, np.float32),
    }

    def compute_gradients(current_params: Parameters) -> Parameters:
        return _gradients(current_params, *batches[rng.integers(len(batches))])

    return BlockLabeller(
        slots, train(parameters, compute_gradients, steps if batches else 0, rate=0.02)
    )


def _bucket_by_length(pages: Sequence[Page], max_blocks: int) -> Iterator[list[int]]:
    """Bucket page indices by length to limit padding. Only a single page can exceed `max_blocks`."""
    sizes = [len(page.blocks) for page in pages]
    remaining = sorted(
        (index for index, size in enumerate(sizes) if size), key=lambda i: -sizes[i]
    )
    while remaining:
        max_size = sizes[remaining[0]]
        candidates = remaining[: max(1, max_blocks // max_size)]
        bucket = [index for index in candidates if 3 * sizes[index] >= max_size]
        remaining = remaining[len(bucket) :]
        yield bucket


def _extract_features(pages: Sequence[Page], slots: Mapping[str, int]) -> _Features:
    blocks = [block for page in pages for block in page.blocks]
    counts = np.array([len(page.blocks) for page in pages])
    spans = []
    container_boundaries = np.zeros(len(blocks) + 1)
    for page, offset in zip(pages, lengths_to_offsets(counts).tolist()):
        for name, start, stop in path_features(page):
            if name in slots:
                spans.append((slots[name], offset + start, offset + stop))
            if stop - start > 1:
                container_boundaries[offset + start] = container_boundaries[
                    offset + stop
                ] = 1
    words = hash_words([block.text.encode() for block in blocks])
    slots = (words.hashes % _WORD_SLOTS).view(np.int64)
    slots += np.repeat(np.arange(len(blocks)) * _WORD_SLOTS, words.counts)
    histogram = np.bincount(slots, minlength=len(blocks) * _WORD_SLOTS).reshape(
        len(blocks), -1
    )
    dense = np.column_stack(
        [
            histogram / (words.counts[:, None] + _WORD_SLOTS),
            np.tanh(np.log1p(words.counts) / 4),
            [block.linked_share for block in blocks],
            [block.text[-1] in ".!?" for block in blocks],
            [block.joint == "\n" for block in blocks],
            container_boundaries[:-1],
            np.ones(len(blocks)),
        ]
    )
    return _Features(
        counts, dense.astype(np.float32), *np.array(spans, np.int64).reshape(-1, 3).T
    )


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    flat_indices = group_ids[:, None] * _INPUTS + np.arange(_INPUTS)
    return np.bincount(flat_indices.ravel(), rows.ravel(), n_groups * _INPUTS).reshape(
        n_groups, _INPUTS
    )


def _forward(parameters: Parameters, features: _Features, trace: list | None = None):
    """Return each block's logit, input vector and hidden states, and the batch's sequence mask."""
    embeddings = parameters["marks"][features.mark_slots]
    n_boundaries = len(features.dense) + 1
    start_sums = _sum_rows_by_group(embeddings, features.mark_firsts, n_boundaries)
    paths = np.cumsum(
        start_sums - _sum_rows_by_group(embeddings, features.mark_stops, n_boundaries),
        axis=0,
    )[:-1]
    inputs = np.tanh(paths.astype(np.float32) + features.dense @ parameters["dense"].T)
    mask = np.arange(features.counts.max()) < features.counts[:, None]
    padded = _pad_sequences(inputs, mask)
    states = lstm_forward(parameters["lstm"], padded, mask.T.astype(np.float32), trace)
    states = states.transpose(2, 0, 1)[mask]
    return states @ parameters["output"] + parameters["bias"], inputs, states, mask


def _pad_sequences(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    padded = np.zeros((*mask.shape, rows.shape[1]), np.float32)
    padded[mask] = rows
    return padded.transpose(1, 2, 0)


def _gradients(
    parameters: Parameters, features: _Features, labels: np.ndarray
) -> Parameters:
    trace: list = []
    logits, inputs, states, mask = _forward(parameters, features, trace)
    grad_logits = 0.5 + 0.5 * np.tanh(logits / 2) - labels
    grad_states = _pad_sequences(np.outer(grad_logits, parameters["output"]), mask)
    grad_lstm, grad_padded = lstm_backward(parameters["lstm"], trace, grad_states)
    grad_preactivations = grad_padded.transpose(2, 0, 1)[mask] * (1 - inputs * inputs)
    prefix_sums = np.cumsum(np.vstack([np.zeros(_INPUTS), grad_preactivations]), axis=0)
    grad_embeddings = (
        prefix_sums[features.mark_stops] - prefix_sums[features.mark_firsts]
    )
    return {
        "marks": _sum_rows_by_group(
            grad_embeddings, features.mark_slots, len(parameters["marks"])
        ),
        "dense": grad_preactivations.T @ features.dense,
        "lstm": grad_lstm,
        "output": grad_logits @ states,
        "bias": grad_logits.sum(keepdims=True),
    }
