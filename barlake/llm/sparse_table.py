"""Sparse table for constant-time range minimum queries and threshold-based range extension."""

import numpy as np


class SparseTable:
    """Range minimum index where row k holds the minimum of the 2 ** k values from each position.

    Windows are truncated at the end of the array. Every method is vectorized over an array of
    independent queries.
    """

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._minima = np.tile(values, (max(self._size.bit_length(), 1), 1))
        for level in range(1, len(self._minima)):
            prev_row = self._minima[level - 1]
            half = 1 << level - 1
            self._minima[level] = prev_row
            self._minima[level, :-half] = np.minimum(prev_row[:-half], prev_row[half:])

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum value from index `first` to `last`, inclusive."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self._minima[level, first], self._minima[level, last + 1 - (1 << level)]
        )

    def reach_right(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the largest index i where all values in (`start`, i] are at least `threshold`."""
        position = start.copy()
        for level in reversed(range(len(self._minima))):
            step = 1 << level
            window_min = self._minima[level].take(position + 1, mode="clip")
            position += step * (
                (position + step < self._size) & (window_min >= threshold)
            )
        return position

    def reach_left(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the smallest index i where all values in (i, `start`] are at least `threshold`."""
        position = start.copy()
        for level in reversed(range(len(self._minima))):
            step = 1 << level
            window_min = self._minima[level].take(position - step + 1, mode="clip")
            position -= step * ((position >= step) & (window_min >= threshold))
        return position
