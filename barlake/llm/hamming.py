"""Multi-index hashing: find 64-bit codes within a Hamming distance without comparing all pairs.

Codes are split into segments. Two codes within a given distance are within a much smaller distance
on at least one segment, so it is enough to look up a small Hamming ball around each segment's value
and verify the candidates. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing" (2012). This module contains the executor-side logic.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from barlake.llm.words import split_by_weight, get_run_positions, find_run_starts

BITS = 64

_MATCHES_PER_CHUNK = 1 << 20


class Segment(NamedTuple):
    """A range of `width` bits starting at bit `shift`, of which at most `radius` may differ."""

    shift: int
    width: int
    radius: int

    def of(self, codes: np.ndarray) -> np.ndarray:
        return codes >> np.uint64(self.shift) & np.uint64((1 << self.width) - 1)


def plan_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Return segments with sum(radius + 1) > `max_distance`, which guarantees no pair is missed."""
    bounds = [BITS * i // n_segments for i in range(n_segments + 1)]
    radius, remainder = divmod(max_distance, n_segments)
    segments = (
        Segment(start, stop - start, radius - (i > remainder))
        for i, (start, stop) in enumerate(zip(bounds, bounds[1:]))
    )
    return [segment for segment in segments if segment.radius >= 0]


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set, by increasing Hamming weight."""
    flips = (
        bits
        for weight in range(radius + 1)
        for bits in combinations(range(width), weight)
    )
    return [sum(1 << bit for bit in bits) for bits in flips]


def find_near_pairs(
    probes: np.ndarray,
    table: np.ndarray,
    segment: Segment,
    max_distance: int,
    is_self_join: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (probe, table) indices of pairs within both the segment radius and `max_distance`.

    With `is_self_join`, the arrays are identical and a pair may be emitted in only one direction.
    """
    table_order = np.argsort(segment.of(table))
    probe_order = np.argsort(segment.of(probes))
    table_keys = segment.of(table[table_order])
    probe_keys = segment.of(probes[probe_order])
    bucket_starts = find_run_starts(table_keys)
    bucket_keys = table_keys[bucket_starts]
    bucket_sizes = np.diff(bucket_starts, append=len(table_keys))
    for mask in hamming_ball(segment.width, segment.radius):
        lookup_keys = probe_keys ^ np.uint64(mask)
        active_probes = (
            np.flatnonzero(lookup_keys >= probe_keys)
            if is_self_join
            else np.arange(len(probe_keys))
        )
        buckets = np.searchsorted(bucket_keys[:-1], lookup_keys[active_probes])
        found = bucket_keys[buckets] == lookup_keys[active_probes]
        active_probes = probe_order[active_probes[found]]
        buckets = buckets[found]
        for chunk in split_by_weight(bucket_sizes[buckets], _MATCHES_PER_CHUNK):
            match_idx, offsets = get_run_positions(bucket_sizes[buckets[chunk]])
            probe_idx = active_probes[chunk][match_idx]
            table_idx = table_order[bucket_starts[buckets[chunk]][match_idx] + offsets]
            within_distance = (
                np.bitwise_count(probes[probe_idx] ^ table[table_idx]) <= max_distance
            )
            yield probe_idx[within_distance], table_idx[within_distance]


def spanning_edges(
    probes: np.ndarray, table: np.ndarray, segment: Segment, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per code, preserving the connected components of the near pairs."""
    is_self_join = np.array_equal(probes, table)
    codes, offset = (
        (table, 0) if is_self_join else (np.concatenate([probes, table]), len(probes))
    )
    roots = np.arange(len(codes))
    for probe_idx, table_idx in find_near_pairs(
        probes, table, segment, max_distance, is_self_join
    ):
        roots = _union_sets(roots, probe_idx, table_idx + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return codes[non_roots], codes[roots[non_roots]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (left, right) pair with union-find and return every element's root."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
