"""Tokenize batches of texts and hash the words without creating a Python object per word."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20

_SPACE_BYTE = ord(" ")
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


WHITE_SPACE_TABLE = make_translation_table(WHITE_SPACE)


class Words(NamedTuple):
    """Word hashes and sizes for several texts. Text i occupies `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spans(self) -> Iterator[slice]:
        return map(slice, self.bounds[:-1].tolist(), self.bounds[1:].tolist())


def mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the hashes of word sequences by one word each."""
    return prefix_hashes * _GOLDEN_RATIO_64 + word_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_run_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than `np.unique` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array at value boundaries into balanced slices of up to about `chunk_bytes`."""
    return split_by_weight(pc.binary_length(values).to_numpy() + 1, chunk_bytes)


def split_by_weight(weights: np.ndarray, chunk_weight: int) -> Iterator[slice]:
    """Split a sequence of positive weights into balanced slices of up to about `chunk_weight`."""
    cumulative = np.cumsum(weights)
    if len(cumulative):
        n_chunks = -(-int(cumulative[-1]) // chunk_weight)
        splits = np.searchsorted(
            cumulative, np.arange(1, n_chunks) * cumulative[-1] // n_chunks, "right"
        )
        bounds = sorted({0, *splits.tolist(), len(cumulative)})
        yield from map(slice, bounds[:-1], bounds[1:])


def as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_pylist()


def hash_words(texts: list[bytes], table: bytes = WHITE_SPACE_TABLE) -> Words:
    """Return each word's 64-bit hash and size in bytes.

    `table` comes from `make_translation_table` and defines the word separators.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix(extend_hashes(sizes.astype(np.uint64), first_block))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix(hashes[pending] + block)
        pending = pending[remaining > 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return Words(hashes, sizes, np.searchsorted(starts, text_starts, "right"))


def iter_words_by_text(
    texts: pa.Array,
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield each text in a batch with its word hashes and word sizes."""
    for chunk in iter_chunks(texts):
        encoded = as_bytes(texts[chunk])
        words = hash_words(encoded)
        for text, span in zip(encoded, words.spans()):
            yield text, words.hashes[span], words.sizes[span]


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of `width` words in one text. A shorter text yields a single shingle."""
    width = min(width, len(hashes))
    n_shingles = len(hashes) - width + 1
    shingles = hashes[:n_shingles]
    for offset in range(1, width):
        shingles = extend_hashes(shingles, hashes[offset : offset + n_shingles])
    return shingles
