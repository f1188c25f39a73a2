"""Executor-side prefix trie logic: compute the trie nodes for a run of sorted paths.

A path encodes a conversation's turns as fixed-width records. After sorting, paths that share a
prefix form a contiguous interval in which the longest common prefix (LCP) of adjacent paths is at
least the prefix's depth. Every node metric is a sum or a minimum over that interval, so a node
that spans several runs can be merged from each run's partial aggregates.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barlake.llm.sparse_table import SparseTable
from barlake.llm.words import (
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    get_run_positions,
)

DIGEST_BYTES = 16
SIZE_BYTES = 4

# `prefix` identifies a node that may have members outside the run, and is null otherwise.
PARTIAL_NODE_SCHEMA = (
    "prefix binary, parent_prefix binary, depth bigint, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint, "
    "first_place bigint, last_place bigint"
)

# Aggregates for the subtree below a path that is only one segment of longer conversations.
DESCENDANT_COLUMNS = ("children_below", "leaves_below", "saved_below")

_TURN_DTYPE = np.dtype([("digest", f"V{DIGEST_BYTES}"), ("size", f">u{SIZE_BYTES}")])


def node_parts(
    run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial trie nodes, in `PARTIAL_NODE_SCHEMA`, for batches of paths.

    Each input row has `place`, `path`, the `previous` path, `copies`, the minimum `conv_id`,
    whether a conversation `continues` beyond the path, and the sums in `DESCENDANT_COLUMNS`.
    Rows with consecutive `place` values form a run. Any row order is correct, but sorted input
    produces the fewest partial nodes.
    """
    for batch in batches:
        run_breaks = np.flatnonzero(np.diff(batch["place"].to_numpy()) != 1) + 1
        bounds = [0, *run_breaks.tolist(), len(batch)]
        for run in map(batch.__getitem__, map(slice, bounds, bounds[1:])):
            yield from (
                _build_run_nodes(run[chunk])
                for chunk in iter_chunks(run["path"], run_bytes)
            )


class _Paths:
    """The turns of several paths, flattened into one array."""

    def __init__(self, paths: pa.Array):
        encoded = [path or b"" for path in as_bytes(paths)]
        self.turns = np.frombuffer(b"".join(encoded), _TURN_DTYPE)
        self.lengths = np.array(list(map(len, encoded))) // _TURN_DTYPE.itemsize
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._bytes_before = lengths_to_offsets(self.turns["size"])

    def text_bytes(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the text bytes in the first `depths` turns of each row, or 0 for depths below 1."""
        starts = self.starts[rows]
        return (
            self._bytes_before[starts + np.maximum(depths, 0)]
            - self._bytes_before[starts]
        )

    def shared_turns(self, other: "_Paths") -> np.ndarray:
        """Return the row-wise LCP length, in turns, of these paths and `other`."""
        lcps = np.minimum(self.lengths, other.lengths)
        rows, positions = get_run_positions(lcps)
        left, right = (
            paths.turns[paths.starts[rows] + positions] for paths in (self, other)
        )
        is_mismatch = left != right
        np.minimum.at(lcps, rows[is_mismatch], positions[is_mismatch])
        return lcps

    def prefix_names(self, row: int) -> list[bytes]:
        """Return the digest of every prefix of one path, indexed by depth."""
        hasher = hashlib.blake2b(digest_size=DIGEST_BYTES)
        digests = [hasher.digest()]
        for turn in self.turns[self.starts[row] :][: self.lengths[row]]:
            hasher.update(turn.tobytes())
            digests.append(hasher.digest())
        return digests


def _build_run_nodes(run: pa.RecordBatch) -> pa.RecordBatch:
    paths = _Paths(run["path"])
    previous_paths = _Paths(run["previous"])
    is_global_first = run["previous"].is_null().to_numpy(zero_copy_only=False)
    lcps = np.where(is_global_first, -1, paths.shared_turns(previous_paths))
    copies = run["copies"].to_numpy()
    positions = run["place"].to_numpy()

    # Each path emits a node per prefix that the previous path lacks; the run's first emits all.
    min_depths = np.concatenate([[0], lcps[1:] + 1])
    node_counts = paths.lengths - min_depths + 1
    rows, offsets = get_run_positions(node_counts)
    depths = min_depths[rows] + offsets

    lcp_table = SparseTable(lcps)
    first = lcp_table.reach_left(rows, depths)
    last = lcp_table.reach_right(rows, depths)
    parent_first = lcp_table.reach_left(rows, depths - 1)
    parents = np.maximum(
        (lengths_to_offsets(node_counts)[:-1] - min_depths)[parent_first] + depths - 1,
        0,
    )
    is_root = depths == 0
    starts_in_run = depths > lcps[first]

    def sum_per_node(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[last + 1] - prefix_sums[first]

    # A path saves the bytes it shares with the previous path, and each duplicate saves all bytes.
    # A subtree's savings exclude its ancestors' bytes, and its first member overall saves nothing.
    all_rows = np.arange(len(run))
    lcp_bytes = paths.text_bytes(all_rows, lcps)
    path_bytes = paths.text_bytes(all_rows, paths.lengths)
    n_convs = sum_per_node(copies)
    saved_bytes = (
        sum_per_node(lcp_bytes + (copies - 1) * path_bytes)
        - starts_in_run * lcp_bytes[first]
    )
    saved_bytes -= (n_convs - starts_in_run) * paths.text_bytes(rows, depths - 1)

    # A path adds a leaf unless it only extends the previous path.
    adds_leaf = lcps < previous_paths.lengths
    n_leaves = sum_per_node(adds_leaf) + (starts_in_run & ~adds_leaf[first])

    n_children = np.bincount(parents[starts_in_run & ~is_root], minlength=len(rows))
    children_below, leaves_below, saved_below = (
        run[name].to_numpy() for name in DESCENDANT_COLUMNS
    )
    n_children += (depths == paths.lengths[rows]) * children_below[rows]
    n_leaves += sum_per_node(
        leaves_below - run["continues"].to_numpy(zero_copy_only=False)
    )
    saved_bytes += sum_per_node(saved_below)

    conv_ids = SparseTable(run["conv_id"].to_numpy()).minimum(first, last)
    prefixes = np.full(len(rows), None)
    for row, on_boundary in ((0, ~starts_in_run), (len(run) - 1, last == len(run) - 1)):
        prefixes[on_boundary] = np.array(paths.prefix_names(row), object)[
            depths[on_boundary]
        ]
    return pa.record_batch(
        {
            "prefix": pa.array(prefixes, pa.binary()),
            "parent_prefix": pa.array(prefixes[parents], pa.binary(), mask=is_root),
            "depth": depths,
            "conv_id": conv_ids,
            "parent_conv_id": pa.array(conv_ids[parents], mask=is_root),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves,
            "saved_bytes": saved_bytes,
            "first_place": positions[first],
            "last_place": positions[last],
        }
    )
