"""Canonical, length-limited Huffman codes for token ids.

Codes are written most significant bit first. A checkpoint is the bit offset of a block of
`IDS_PER_BLOCK` ids, so blocks can be decoded independently and in parallel.
"""

from functools import cached_property

import numpy as np

from barlake.llm.words import find_run_starts

IDS_PER_BLOCK = 256

# A code must fit into a 32-bit window that may begin up to seven bits before it.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` with package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)

    items = weights
    leaves_by_level = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        packages = items[0:-1:2] + items[1::2]
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        items = items[order]
        leaves_by_level.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaves_by_level):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.int64)
        self._longest = int(self._lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ranked = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of maximum-length bit patterns that have each code as a prefix.
        self._patterns = 1 << self._longest - self._lengths[self._ranked]

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._ranked] = np.cumsum(self._patterns) - self._patterns
        return codes << 64 - self._longest

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit pattern to its first code's `id << 5 | length`."""
        entries = self._ranked << 5 | self._lengths[self._ranked]
        return np.repeat(entries, self._patterns).astype(np.uint32)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the bitstream and each block's checkpoint."""
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        bit_offsets = np.cumsum(lengths) - lengths
        # Align each code in a 64-bit window starting at its 32-bit word, as it may span two words.
        word_indices = bit_offsets >> 5
        shifted_codes = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, find_run_starts(word_indices)
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        n_bytes = (int(bit_offsets[-1] + lengths[-1]) + 7) // 8
        return words.astype(">u4").tobytes()[:n_bytes], bit_offsets[::IDS_PER_BLOCK]

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the first `count` ids from the blocks that start at `checkpoints`."""
        padded = bitstream + bytes(IDS_PER_BLOCK * MAX_CODE_LENGTH // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = np.array(checkpoints, np.int64)
        entries = np.empty((min(count, IDS_PER_BLOCK), len(bit_offsets)), np.uint32)
        for step_entries in entries:
            window = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            self._table.take(
                window >> 32 - self._longest, out=step_entries, mode="clip"
            )
            bit_offsets += step_entries & 31
        return entries.T.ravel()[:count] >> 5
