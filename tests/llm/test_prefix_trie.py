"""The prefix trie against a plain recursive one. All conversations are made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, when

from barlake.llm.prefix_trie import RUN_BYTES, build_prefix_trie, with_end_digests
from barlake.llm.sparse_table import SparseTable
from barlake.llm.trie_paths import TURNS_PER_SEGMENT, build_conversation_paths
from tests.compare import assert_rows
from tests.llm.plain import trie_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONFLICTING_COLUMNS = ("path", "place", "depth", "record", "n_turns", "Range")


def create_turns_df(spark, rows):
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(3)
    return turns.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def build(
    spark, conversations, run_bytes=RUN_BYTES, turns_per_segment=TURNS_PER_SEGMENT
):
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = spark.createDataFrame(list(zip(conversations)), "conv_id bigint")
    return build_prefix_trie(
        create_turns_df(spark, rows), conv_ids_df, run_bytes, turns_per_segment
    )


def get_trie_nodes(trie):
    return with_end_digests(trie).drop("first_place", "last_place")


def random_conversations(seed: int, count: int) -> dict:
    """Generate conversations from a few distinct turns so prefixes are shared at every depth.

    About a third of the conversations are identical.
    """
    rng = random.Random(seed)
    turn_pool = [
        ("user", "hi"),
        ("user", "é😀"),
        ("bot", "hi"),
        ("", ""),
        ("us", "erhi"),
    ]
    duplicate_turns = [turn_pool[0], turn_pool[2], turn_pool[1]]
    conv_ids = rng.sample(range(-40_000, 40_000), count)
    random_turns = (
        rng.choices(turn_pool, [6, 2, 2, 1, 1], k=rng.randint(0, 7)) for _ in conv_ids
    )
    return {
        n: duplicate_turns if n % 3 == 0 else turns
        for n, turns in zip(conv_ids, random_turns)
    }


@settings(deadline=None)
@given(st.lists(st.integers(-1, 4), min_size=1, max_size=40), st.integers(-1, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    indices = np.arange(len(values))
    starts, ends = np.triu_indices(len(values))
    expected = [min(values[start : end + 1]) for start, end in zip(starts, ends)]
    assert table.minimum(starts, ends).tolist() == expected
    bounds = zip(
        indices,
        table.reach_left(indices, threshold),
        table.reach_right(indices, threshold),
    )
    for start, left, right in bounds:
        assert all(value >= threshold for value in values[left + 1 : right + 1])
        assert left <= start <= right
        assert left == 0 or values[left] < threshold
        assert right == len(values) - 1 or values[right + 1] < threshold


@pytest.mark.parametrize("run_bytes", [RUN_BYTES, 700, 1])
def test_nodes_are_independent_of_sorted_run_size(spark, no_broadcasts, run_bytes):
    conversations = random_conversations(run_bytes, 600)
    assert_rows(
        get_trie_nodes(build(spark, conversations, run_bytes)), trie_rows(conversations)
    )


def test_node_position_range_contains_exactly_its_members(spark):
    conversations = random_conversations(5, 150)
    trie = build(spark, conversations, run_bytes=300)
    members = trie.members.collect()
    assert {row.conv_id: row.n_turns for row in members} == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }
    for node in trie.nodes.collect():
        prefix = conversations[node.conv_id][: node.depth]
        actual = {
            m.conv_id for m in members if node.first_place <= m.place <= node.last_place
        }
        assert actual == {
            n for n, turns in conversations.items() if turns[: node.depth] == prefix
        }


@pytest.mark.parametrize(
    ("stretch_turns", "run_bytes"), [(1, RUN_BYTES), (2, 1), (3, 700)]
)
def test_trie_is_independent_of_segment_size(spark, stretch_turns, run_bytes):
    conversations = random_conversations(stretch_turns, 400)
    trie = build(spark, conversations, run_bytes, stretch_turns)
    assert_rows(get_trie_nodes(trie), trie_rows(conversations))
    members = trie.members.collect()
    for node in trie.nodes.collect():
        prefix = conversations[node.conv_id][: node.depth]
        actual = [
            m.conv_id for m in members if node.first_place <= m.place <= node.last_place
        ]
        expected = [
            n for n, turns in conversations.items() if turns[: node.depth] == prefix
        ]
        assert sorted(actual) == sorted(expected)


def test_splits_conversation_of_duplicate_rows_into_bounded_segments(
    spark, no_broadcasts
):
    turns = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, id) conv_id", "int(NULL) turn", "'user' role", "'hi' text"
    )
    paths = (
        build_conversation_paths(turns, None, 300)
        .filter("conv_id = -1")
        .sort("stretch")
        .collect()
    )
    assert [len(row.path) // 20 for row in paths] == [300, 300, 300, 100]
    assert [row.continues for row in paths] == [True, True, True, False]
    assert {row.n_turns for row in paths} == {1000}
    assert len({bytes(row.path[:20]) for row in paths}) == 4


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", long_text),
    ]
    rows += [
        (2, 1, "a", long_text),
        (None, 0, "a", "no conversation"),
        (3, None, "a", None),
    ]
    expected = {
        1: [("", ""), ("a", long_text)],
        2: [("", ""), ("a", long_text), ("a", long_text)],
        3: [("a", "")],
    }
    assert_rows(
        get_trie_nodes(build_prefix_trie(create_turns_df(spark, rows))),
        trie_rows(expected),
    )


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 7, "a", "y"), (2, 7, "a", "x")]
    nodes = build_prefix_trie(create_turns_df(spark, rows)).nodes
    assert_rows(nodes.select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)])


def test_long_conversations_that_diverge_near_the_end(spark):
    n_turns = 20_000
    text = when(col("id") == n_turns - 2, "b").otherwise("a")
    turns = spark.range(2 * n_turns).select(
        floor(col("id") / n_turns), "id", lit("user"), text
    )
    nodes = build_prefix_trie(turns.toDF("conv_id", "turn", "role", "text")).nodes
    assert nodes.count() == n_turns + 3
    assert_rows(
        nodes.filter("depth = 0").select("n_leaves", "saved_bytes"), [(2, n_turns - 2)]
    )


@pytest.mark.parametrize("conversations", [{}, {4: [], 2: []}])
def test_empty_turns_produce_at_most_a_root_node(spark, conversations):
    assert_rows(get_trie_nodes(build(spark, conversations)), trie_rows(conversations))
