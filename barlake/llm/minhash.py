"""Sketch each text's shingle set, and use the sketches to filter candidate near-duplicate pairs.

A sketch has two parts. The MinHash signature holds the minima of many universal hash functions;
the fraction that match between two texts estimates their Jaccard similarity. The parity bitmap has
one bit per bucket, set if an odd number of shingles hash to it. The Hamming distance between two
bitmaps is a lower bound on the size of the sets' symmetric difference, so it prunes pairs with no
false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from barlake.llm.words import distinct, mix, hash_shingles, iter_words_by_text

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_CHUNK = 256
_MIN_PARITY_BITS = 512

# Tolerance on signature matches, in standard deviations. A pair at the threshold falls below it
# about once in a million.
_SIGNATURE_SLACK = 5.5


@dataclass(frozen=True)
class MinHash:
    """The Jaccard similarity threshold and the shingling and LSH banding parameters.

    A pair with similarity s shares no band with probability (1 - s^rows)^bands. With the defaults
    that is 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 1

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so a pair exactly at the threshold always matches."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def _coefficients(self) -> np.ndarray:
        shape = (2, self.bands * self.rows)
        return np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )

    @cached_property
    def _least_agreement(self) -> float:
        n_hashes = self.bands * self.rows
        match_prob = self.threshold
        return n_hashes * match_prob - _SIGNATURE_SLACK * math.sqrt(
            n_hashes * match_prob * (1 - match_prob)
        )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        for _, words, _ in iter_words_by_text(texts):
            yield distinct(mix(hash_shingles(words, self.width)))

    def signature(self, members: np.ndarray) -> bytes:
        """Return the minima of multiply-add-shift hashes (Dietzfelbinger), truncated to 16 bits."""
        multipliers, addends = self._coefficients
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
        keys = (members & 0xFFFFFFFF)[:, None]
        for start in range(0, len(keys), _SHINGLES_PER_CHUNK):
            hashes = keys[start : start + _SHINGLES_PER_CHUNK] * multipliers
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> 32).astype(SIGNATURE_TYPE).tobytes()

    def may_link(
        self,
        n_matches: np.ndarray,
        distance: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair can reach the threshold, given its sketches and set sizes."""
        numerator, denominator = self.ratio
        distance = np.maximum(distance, np.abs(size - other_size))
        within_bound = distance * (denominator + numerator) <= (size + other_size) * (
            denominator - numerator
        )
        return within_bound & (n_matches >= self._least_agreement)


def set_digest(members: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(members.tobytes())


def parity_bitmap(members: np.ndarray) -> bytes:
    """Build a bitmap of two to four bits per shingle, sized to a power of two to allow folding."""
    n_bits = max(_MIN_PARITY_BITS, 2 << len(members).bit_length())
    bucket_counts = np.bincount((members & n_bits - 1).view(np.int64), minlength=n_bits)
    return np.packbits(bucket_counts & 1).tobytes()


def fold_bitmap(bitmap: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the same set's bitmap of `n_bytes` bytes, as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_bytes // 8), axis=0
    )


def hamming_distance(bitmap: np.ndarray, other_bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmap ^ other_bitmaps).sum(axis=-1, dtype=np.int64)
