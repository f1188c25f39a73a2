"""Text quality features that separate prose from junk in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from barlake.llm.words import (
    WHITE_SPACE,
    find_run_starts,
    hash_shingles,
    iter_words_by_text,
)

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:?",
    "exclamation_marks": "!",
    "symbols": "#$%&*+/<=>@\\^_`|~[]{}",
    "white_space": WHITE_SPACE.decode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(code) in chars for code in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_phrases",
    "log_words",
    "log_word_size",
)

# Smooth ratios by adding this many bytes or words to the denominator. Otherwise very short texts
# would produce extreme ratios.
_SMOOTHING_BYTES = 60
_SMOOTHING_WORDS = 10
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 5


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values per text, transformed to be roughly normal.

    Ratios use the arcsine square root transform to stabilize their variance.
    """
    rows = [_compute_feature_row(*tokenized) for tokenized in iter_words_by_text(texts)]
    features = np.array(rows, float).reshape(len(texts), len(FEATURE_NAMES))
    features[:, :-2] = np.arcsin(np.sqrt(features[:, :-2]))
    return features


def _compute_feature_row(
    text: bytes, words: np.ndarray, word_sizes: np.ndarray
) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    frequencies = np.diff(find_run_starts(np.sort(words)), append=len(words))
    shingles = hash_shingles(words, _PHRASE_WORDS)
    word_counts = (
        np.count_nonzero(word_sizes <= _SHORT_WORD_BYTES),
        len(words) - len(frequencies),
        frequencies.max(initial=1) - 1,
        np.count_nonzero(words[1:] == words[:-1]),
        len(shingles) - len(find_run_starts(np.sort(shingles))),
    )
    smoothed_word_count = len(words) + _SMOOTHING_WORDS
    return [
        *(_BYTE_CLASS_MATRIX @ byte_counts / (len(text) + _SMOOTHING_BYTES)),
        *(count / smoothed_word_count for count in word_counts),
        np.log(smoothed_word_count),
        np.log((len(text) + _SMOOTHING_BYTES) / smoothed_word_count),
    ]
