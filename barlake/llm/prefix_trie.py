"""Build a prefix trie over conversation turns to measure the savings from prefix sharing.

1. Each turn is reduced to a digest and a size on the map side, so no text is shuffled.
2. Identical conversations are deduplicated into a single path.
3. Paths are sorted globally across tasks, so a very common first turn does not cause skew.
4. Tasks find each prefix's interval of members by binary search in a sparse table of the longest
   common prefix (LCP) lengths of adjacent paths; see `trie_intervals`.
5. The few nodes that touch the boundary of a task's run are merged by prefix.

A long conversation is split into segments, one path each; see `trie_paths`. Its later segments form
separate subtrees, whose aggregates are propagated up to the paths that precede them.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    length,
    lit,
    shiftright,
    sort_array,
    when,
)

from barlake.llm.frames import materialize_table, materialize_with_total, write_table
from barlake.llm.trie_intervals import (
    DESCENDANT_COLUMNS,
    PARTIAL_NODE_SCHEMA,
    node_parts,
)
from barlake.llm.trie_paths import (
    TURNS_PER_SEGMENT,
    build_conversation_paths,
    range_partition_and_index,
)
from barlake.operators.conform import union_all
from barlake.operators.joins import skew_join
from barlake.session import get_task_slots
from barlake.storage.scratch import new_scratch_path, scratch_scope

RUN_BYTES = 1 << 21

_RANGE_BYTES = 1 << 26
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    *_SUM_COLUMNS,
    "first_place",
    "last_place",
)

# Ids that differ only in this many low bits are sorted and serialised as one block.
_ID_BLOCK_BITS = 14
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns. The root is the empty prefix.

    Each row of `nodes` is keyed by its `depth` and its smallest member's `conv_id`. It holds
    `parent_conv_id` (null for the root), the member count `n_convs` and `n_children`. Two columns
    cover its subtree, including the node itself: the leaf count `n_leaves`, and `saved_bytes`, the
    size of the text that need not be stored or encoded again if each node is stored once.

    Each row of `members` holds a `conv_id`, its `n_turns` and `place`, its position in trie order.
    A node's members are the rows from its `first_place` to its `last_place`. Positions are not
    contiguous and are only meaningful within one trie. A long conversation has one row per
    segment, at most one of which falls within any node's range.
    """

    nodes: DataFrame
    members: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    run_bytes: int = RUN_BYTES,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a prefix trie from rows of `conv_id`, `turn`, `role` and `text`.

    Two turns are equal if their role and text match; a null role or text is treated as empty.
    Turns are ordered by `turn`, nulls first, with ties broken by digest, so input order does not
    matter. A duplicate row counts as an extra turn. Rows with a null `conv_id` are dropped.

    `conversations` may list additional `conv_id`s; those without turns belong only to the root.
    If there are no conversations, the trie has no nodes, not even a root.

    A row holds at most `turns_per_segment` turns, at 20 bytes each regardless of text length, so
    even a single conversation is distributed across all tasks.
    """
    if turns_per_segment < 1:
        raise ValueError("a stretch must hold at least one turn")
    spark = turns.sparkSession
    nodes_path = new_scratch_path(spark, "trie-nodes")
    members_path = new_scratch_path(spark, "trie-members")
    with scratch_scope():
        paths = build_conversation_paths(turns, conversations, turns_per_segment)
        paths, total_bytes = materialize_with_total(paths, "paths", length("path"))
        sorted_paths = _sort_distinct_paths(
            paths, max(get_task_slots(spark), total_bytes // _RANGE_BYTES)
        )
        sorted_paths, num_continuing = materialize_with_total(
            sorted_paths, "ordered", col("continues")
        )
        positions = sorted_paths.select(
            "path", "place", col("conv_id").alias("smallest")
        )
        members = skew_join(paths, positions, "path", spread_by=["conv_id"]).drop(
            "path"
        )
        if num_continuing:
            members = materialize_table(members, "placed")
            nodes = _build_segmented_nodes(
                sorted_paths, members, run_bytes, turns_per_segment
            )
        else:
            nodes = _build_nodes(sorted_paths, run_bytes)
        return PrefixTrie(
            write_table(nodes, nodes_path),
            write_table(members.select("conv_id", "n_turns", "place"), members_path),
        )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256` to the nodes, so two builds can be compared without listing members.

    It is the hex digest of the ascending, comma-separated ids of the conversations that end at the
    node. Blocks of ids are sorted and serialised in parallel. Hashing is sequential, so each node's
    blocks are then streamed through a single hasher in constant memory.
    """
    node_keys = ["first_place", "depth"]
    end_members = trie.members.select("place", "n_turns", "conv_id").toDF(
        *node_keys, "conv_id"
    )
    ids_csv = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    digests = (
        end_members.groupBy(
            *node_keys, shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
        )
        .agg(ids_csv.alias("ids"))
        .repartition(*node_keys)
        .sortWithinPartitions(*node_keys, "block")
        .drop("block")
        .mapInArrow(
            _digest_blocks, "first_place bigint, depth bigint, ends_sha256 string"
        )
    )
    joined = trie.nodes.join(digests, node_keys, "left").select(
        *trie.nodes.columns, "ends_sha256"
    )
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _sort_distinct_paths(paths: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate and sort paths, adding `range` and a `place` that is consecutive within it."""
    distinct_paths = paths.groupBy("stretch", "path").agg(
        count("*").alias("copies"),
        F.min("conv_id").alias("conv_id"),
        F.max("continues").alias("continues"),
    )
    return range_partition_and_index(distinct_paths, num_partitions, "stretch", "path")


def _build_nodes(
    sorted_paths: DataFrame, run_bytes: int, descendants: DataFrame | None = None
) -> DataFrame:
    """Build trie nodes from sorted paths. `descendants` holds later segments' totals by `place`."""
    paths = _with_previous_path(
        sorted_paths
        if descendants is None
        else sorted_paths.join(descendants, "place", "left")
    )
    if descendants is None:
        paths = paths.withColumns(dict.fromkeys(DESCENDANT_COLUMNS, lit(0)))
    partial_nodes = paths.fillna(0, DESCENDANT_COLUMNS).mapInArrow(
        partial(node_parts, run_bytes), PARTIAL_NODE_SCHEMA
    )
    return _merge_partial_nodes(materialize_table(partial_nodes, "node-parts"))


def _build_segmented_nodes(
    sorted_paths: DataFrame, members: DataFrame, run_bytes: int, turns_per_segment: int
) -> DataFrame:
    """Build trie nodes in a fixed number of steps when conversations span multiple segments."""
    segment, depth = col("stretch"), col("depth")
    first_paths = sorted_paths.filter(segment == 0)
    later_paths = sorted_paths.filter(segment > 0)
    predecessors = members.filter("continues").withColumn("stretch", segment + 1)
    origins = later_paths.select(
        "conv_id", "stretch", col("place").alias("first_place")
    )
    origins = origins.join(predecessors, ["conv_id", "stretch"])
    origins = materialize_table(
        origins.select("first_place", "stretch", "smallest"), "origins"
    )

    subtree_roots = (
        _build_nodes(later_paths, run_bytes)
        .filter(depth == 1)
        .join(origins, "first_place")
    )
    descendants = materialize_table(
        _aggregate_descendants(predecessors, subtree_roots), "below"
    )
    parent_id = when(depth == 1, col("smallest")).otherwise(col("parent_conv_id"))
    later_nodes = (
        _build_nodes(later_paths, run_bytes, descendants)
        .filter(depth > 0)
        .join(origins, "first_place")
    )
    later_nodes = later_nodes.withColumns(
        {"depth": depth + segment * turns_per_segment, "parent_conv_id": parent_id}
    )
    return union_all(
        [
            _build_nodes(first_paths, run_bytes, descendants),
            later_nodes.select(*_NODE_COLUMNS),
        ]
    )


def _aggregate_descendants(
    predecessors: DataFrame, subtree_roots: DataFrame
) -> DataFrame:
    """Compute `DESCENDANT_COLUMNS` by `place` from each segment's predecessors and subtree roots.

    A subtree root's totals are attributed to its smallest member and propagated through all of
    that conversation's earlier segments.
    """
    root_totals = subtree_roots.select("conv_id", "stretch", "n_leaves", "saved_bytes")
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("stretch"))
    sums = predecessors.join(root_totals, ["conv_id", "stretch"], "left").select(
        "place",
        col("n_leaves").isNotNull().cast("int").alias("children_below"),
        F.sum("n_leaves").over(suffix_window).alias("leaves_below"),
        F.sum("saved_bytes").over(suffix_window).alias("saved_below"),
    )
    return sums.groupBy("place").agg(
        *(F.sum(name).alias(name) for name in DESCENDANT_COLUMNS)
    )


def _with_previous_path(sorted_paths: DataFrame) -> DataFrame:
    """Add the preceding path as `previous`, copying each range's last path into the next range."""
    last_paths = sorted_paths.groupBy("range").agg(
        F.max("place").alias("place"), F.max("path").alias("path")
    )
    # This single-partition window holds only one row per range.
    next_range = lead("range").over(
        Window.partitionBy(col("range") >= 0).orderBy("range")
    )
    boundary_rows = last_paths.withColumn("range", next_range).dropna()
    previous = lag("path").over(Window.partitionBy("range").orderBy("place"))
    return (
        union_all([sorted_paths, boundary_rows])
        .withColumn("previous", previous)
        .dropna(subset="copies")
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial nodes by prefix and resolve their children's `parent_conv_id`."""
    min_columns = ("parent_prefix", "depth", "conv_id", "first_place")
    merged = (
        partial_nodes.dropna(subset="prefix")
        .groupBy("prefix")
        .agg(
            *(F.min(name).alias(name) for name in min_columns),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.max("last_place").alias("last_place"),
        )
    )
    merged = materialize_table(merged, "merged-nodes")
    nodes = union_all([partial_nodes.filter(col("prefix").isNull()), merged])
    parents = merged.select("prefix", "conv_id").toDF("parent_prefix", "parent_conv_id")
    unresolved = nodes.dropna(subset="parent_prefix").drop("parent_conv_id")
    resolved = skew_join(unresolved, parents, "parent_prefix", spread_by=["conv_id"])
    return union_all([nodes.filter(col("parent_prefix").isNull()), resolved]).select(
        *_NODE_COLUMNS
    )


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (position, depth), blocks in groupby(rows, itemgetter(0, 1)):
            hasher = hashlib.sha256()
            for index, (*_, ids) in enumerate(blocks):
                hasher.update((f",{ids}" if index else ids).encode())
            yield {
                "first_place": position,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)
