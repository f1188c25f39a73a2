"""Character-level PII tagging with a bidirectional LSTM and a CRF.

The network runs on overlapping windows, so memory use is independent of text length. Each character
is scored by the window whose core (the part between the margins) contains it. Viterbi decoding then
finds one best path for the whole text, so spans are not split at window boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barlake.llm.crf import (
    viterbi_decode,
    crf_gradients,
    local_gradients,
    ambiguous_positions,
)
from barlake.llm.lstm import (
    Parameters,
    lstm_backward,
    lstm_forward,
    init_lstm_weights,
    random_matrix,
    train,
)
from barlake.llm.pii_patterns import PII_KINDS, Span
from barlake.llm.words import lengths_to_offsets, find_run_starts

WINDOW_STRIDE = 208
WINDOW_MARGIN = 24

# BIO tagging: 0 is outside. For kind k, 2k + 1 is the begin tag and 2k + 2 the inside tag.
_NUM_TAGS = 1 + 2 * len(PII_KINDS)
_EMBEDDING, _HIDDEN = 8, 12
_WINDOWS_PER_BATCH = 512
_TRAINING_WINDOW, _TRAINING_BATCH = 96, 32

# Bounded transition scores let `ambiguous_positions` exclude nearly every character from Viterbi.
_TRANSITION_LIMIT = 1.0


def _encode_char(code: int) -> int:
    """Map an ASCII code to a symbol, normalising case, digits and whitespace.

    `_SYMBOL_TABLE` maps all non-ASCII characters to a single letter.
    """
    char = chr(code).lower()
    return ord("0" if char.isdigit() else " " if char.isspace() else char)


_SYMBOL_TABLE = np.array([*map(_encode_char, range(128)), ord("x")], np.uint8)


@dataclass(frozen=True)
class Tagger:
    parameters: Parameters

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the PII spans of each text, independently of the other texts in the batch."""
        lengths = np.array([len(text) for text in texts], np.int64)
        # Pad each text to a multiple of the stride, with enough spaces to isolate it from the next.
        offsets = (
            lengths_to_offsets((lengths + WINDOW_MARGIN) // WINDOW_STRIDE + 1)
            * WINDOW_STRIDE
        )
        padded_lengths = np.diff(offsets).tolist()
        stream = _encode_text(
            " " * WINDOW_MARGIN
            + "".join(map(str.ljust, texts, padded_lengths))
            + " " * WINDOW_MARGIN
        )
        positions, scores = self._undecided_places(stream)
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        in_text = positions - offsets[text_ids] < lengths[text_ids]
        positions = positions[in_text]
        scores = scores[in_text]
        text_ids = text_ids[in_text]

        run_ids = positions - np.arange(len(positions))
        tags = viterbi_decode(
            scores,
            find_run_starts(run_ids),
            _compute_transition_scores(self.parameters),
        )
        kinds = (tags.astype(np.int64) - 1) // 2
        is_continuation = tags % 2 == 0
        # Transitions are learned, not enforced, so a span may also start with an inside tag.
        is_start = ~(is_continuation & (kinds == np.roll(kinds, 1)))
        is_start[find_run_starts(run_ids)] = True
        span_starts = np.flatnonzero(is_start)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for index, length in zip(
            span_starts.tolist(), np.diff(span_starts, append=len(tags)).tolist()
        ):
            if tags[index]:
                start = int(positions[index] - offsets[text_ids[index]])
                spans_by_text[text_ids[index]].append(
                    Span(start, int(kinds[index]), start + length)
                )
        return spans_by_text

    def _undecided_places(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = np.lib.stride_tricks.sliding_window_view(
            stream, WINDOW_STRIDE + 2 * WINDOW_MARGIN
        )[::WINDOW_STRIDE]
        positions, scores = [], []
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            symbols = windows[batch_start : batch_start + _WINDOWS_PER_BATCH].T
            states = lstm_forward(
                self.parameters["lstm"], _embed_symbols(self.parameters, symbols)
            )
            core_scores = _compute_tag_scores(
                self.parameters, states[WINDOW_MARGIN:-WINDOW_MARGIN]
            )
            window, step = np.nonzero(
                ambiguous_positions(
                    core_scores, _compute_transition_scores(self.parameters)
                ).T
            )
            positions.append((batch_start + window) * WINDOW_STRIDE + step)
            scores.append(core_scores[step, :, window])
        return np.concatenate(positions), np.concatenate(scores)


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], steps: int, seed: int = 0
) -> Tagger:
    """Jointly train the network and CRF transitions on random windows of the labelled texts."""
    rng = np.random.default_rng(seed)
    padding = " " * _TRAINING_WINDOW
    symbols = _encode_text("".join(text + " " for text, _ in examples) + padding)
    tags = np.zeros(len(symbols), np.int8)
    for (_, spans), offset in zip(
        examples, lengths_to_offsets([len(text) + 1 for text, _ in examples])
    ):
        for start, kind, end in spans:
            tags[offset + start : offset + end] = 2 * kind + 2
            tags[offset + start] = 2 * kind + 1

    def compute_batch_gradients(parameters: Parameters) -> Parameters:
        window_starts = rng.integers(
            len(symbols) - _TRAINING_WINDOW + 1, size=_TRAINING_BATCH
        )
        positions = window_starts + np.arange(_TRAINING_WINDOW)[:, None]
        return compute_tagger_gradients(parameters, symbols[positions], tags[positions])

    return Tagger(
        train(init_parameters(rng), compute_batch_gradients, steps, rate=0.02)
    )


def init_parameters(rng: np.random.Generator) -> Parameters:
    """Initialise the network parameters with a bias toward the outside tag."""
    return {
        "embedding": 2 * random_matrix(rng, 128, _EMBEDDING),
        "lstm": init_lstm_weights(rng, _EMBEDDING, _HIDDEN),
        "output": random_matrix(rng, _NUM_TAGS, 2 * _HIDDEN),
        "bias": 3 * np.eye(_NUM_TAGS, 1, dtype=np.float32),
        "transitions": np.zeros((_NUM_TAGS, _NUM_TAGS), np.float32),
    }


def compute_tagger_gradients(
    parameters: Parameters, symbols: np.ndarray, tags: np.ndarray
) -> Parameters:
    """Compute the loss gradients for windows of shape (time, batch).

    The loss is the negative log likelihood of the tag sequence plus that of each individual tag.
    The second term makes the network confident on non-PII text without relying on the transitions.
    """
    trace: list = []
    states = lstm_forward(
        parameters["lstm"], _embed_symbols(parameters, symbols), trace=trace
    )
    transitions = _compute_transition_scores(parameters)
    scores = _compute_tag_scores(parameters, states)
    grad_scores, grad_transitions = crf_gradients(scores, transitions, tags)
    grad_scores += local_gradients(scores, tags)
    grad_states = parameters["output"].T @ grad_scores
    grad_lstm, grad_inputs = lstm_backward(parameters["lstm"], trace, grad_states)
    columns = (
        np.bincount(symbols.ravel(), row.ravel(), 128)
        for row in grad_inputs.swapaxes(0, 1)
    )
    return {
        "embedding": np.column_stack(list(columns)),
        "lstm": grad_lstm,
        "output": (grad_scores @ states.swapaxes(1, 2)).sum(axis=0),
        "bias": grad_scores.sum(axis=(0, 2))[:, None],
        "transitions": grad_transitions * (1 - (transitions / _TRANSITION_LIMIT) ** 2),
    }


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _embed_symbols(parameters: Parameters, symbols: np.ndarray) -> np.ndarray:
    return parameters["embedding"].take(symbols, axis=0).swapaxes(1, 2)


def _compute_tag_scores(parameters: Parameters, states: np.ndarray) -> np.ndarray:
    return parameters["output"] @ states + parameters["bias"]


def _compute_transition_scores(parameters: Parameters) -> np.ndarray:
    return _TRANSITION_LIMIT * np.tanh(parameters["transitions"] / _TRANSITION_LIMIT)
