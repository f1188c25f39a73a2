"""Executor-side part of the spelling search: vectorized all-pairs comparison of two word blocks.

Each block is a padded matrix of code points, built both left-aligned and right-aligned. Two distinct
words have edit distance 1 if and only if their common prefix and suffix lengths, summed and capped
at the shorter word's length, reach the longer word's length minus one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barlake.llm.words import lengths_to_offsets, split_by_weight

PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"

_CELLS_PER_CHUNK = 1 << 18

# Each side uses a different padding value, so padding never matches.
_LEFT_PAD, _RIGHT_PAD = -1, -2


def single_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each tile's word pairs at edit distance 1, as `PAIR_SCHEMA` batches.

    A tile has `left` and `right` lists of (`word`, `n`). It only emits pairs whose shorter word has
    length `shorter` and whose first mismatch is in [`start`, `stop`). A `mirrored` tile has the
    same list on both sides. Tiles of similar shape are stacked, so many small tiles need no more
    calls than one large tile.
    """
    for batch in batches:
        left, right = _Blocks(batch["left"], _LEFT_PAD), _Blocks(
            batch["right"], _RIGHT_PAD
        )
        rounded_sizes = [1 << np.frexp(side.sizes - 1)[1] for side in (left, right)]
        shapes = np.column_stack([*rounded_sizes, batch["shorter"].to_numpy()])
        unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        for shape_id, (n_rows, n_cols, length) in enumerate(unique_shapes.tolist()):
            tiles = np.flatnonzero(shape_ids == shape_id)
            cell_counts = np.full(
                len(tiles), max(n_rows * n_cols, (n_rows + n_cols) * length)
            )
            for chunk in split_by_weight(cell_counts, _CELLS_PER_CHUNK):
                left_idx, right_idx = _find_tile_pairs(
                    batch, left, right, tiles[chunk], length
                )
                arrays = (
                    left.entries.take(left_idx).flatten()
                    + right.entries.take(right_idx).flatten()
                )
                yield pa.record_batch(arrays, names=["word", "n", "other", "other_n"])


class _Blocks:
    """The word blocks for one side (left or right) of every tile in a batch."""

    def __init__(self, word_lists: pa.Array, pad_value: int):
        self.entries = word_lists.flatten()
        self.sizes = word_lists.value_lengths().to_numpy()
        self.starts = lengths_to_offsets(self.sizes)
        words = self.entries.field("word").to_pylist()
        # Append two sentinels: an empty word to pad blocks, and a code point to pad words.
        self._lengths = np.array([*map(len, words), 0])
        self._word_starts = lengths_to_offsets(self._lengths)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        self._points = np.append(code_points, np.int32(pad_value))

    def matrices(
        self, tiles: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word lengths and the padded code points in forward and reverse order.

        Lengths are indexed by (tile, word), and code points by (position, tile, word).
        """
        slots = np.arange(self.sizes[tiles].max())
        word_idx = np.where(
            slots < self.sizes[tiles, None], self.starts[tiles, None] + slots, -1
        )
        lengths = self._lengths[word_idx]
        starts = self._word_starts[word_idx]
        positions = np.arange(width)[:, None, None]
        forward = starts + positions
        backward = starts + lengths - 1 - positions
        padded = (
            self._points[np.where(positions < lengths, idx, -1)]
            for idx in (forward, backward)
        )
        return lengths, *padded


def _find_tile_pairs(
    batch: pa.RecordBatch,
    left: _Blocks,
    right: _Blocks,
    tiles: np.ndarray,
    shorter_len: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right entry indices of the single-edit pairs assigned to these tiles."""
    lengths, forward, backward = zip(
        left.matrices(tiles, shorter_len), right.matrices(tiles, shorter_len)
    )
    prefix_len = _common_prefix_lengths(*forward)
    common_len = prefix_len + _common_prefix_lengths(*backward)
    tile, row, column = candidates = np.nonzero(common_len >= shorter_len - 1)

    left_len = lengths[0][tile, row]
    right_len = lengths[1][tile, column]
    longer_len = np.maximum(left_len, right_len)
    prefix_len = prefix_len[candidates]
    is_single_edit = (
        (np.minimum(left_len, right_len) == shorter_len)
        & (common_len[candidates] >= longer_len - 1)
        & (prefix_len < longer_len)
    )

    tile = tiles[tile]
    start, stop, mirrored = (
        batch[name].to_numpy(zero_copy_only=False)[tile]
        for name in ("start", "stop", "mirrored")
    )
    edit_pos = np.minimum(prefix_len, shorter_len - 1)
    should_emit = (
        is_single_edit
        & (start <= edit_pos)
        & (edit_pos < stop)
        & (~mirrored | (row < column))
    )
    return (left.starts[tile] + row)[should_emit], (right.starts[tile] + column)[
        should_emit
    ]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each (tile, left word, right word)."""
    prefix_matches = np.ones((*left.shape[1:], right.shape[2]), bool)
    prefix_lengths = np.zeros(prefix_matches.shape, np.min_scalar_type(2 * len(left)))
    for left_chars, right_chars in zip(left, right):
        prefix_matches &= left_chars[:, :, None] == right_chars[:, None, :]
        prefix_lengths += prefix_matches
    return prefix_lengths
