"""Encode conversations as bounded-length paths for the prefix trie.

A path is a segment of consecutive turns, each reduced to a digest and a size. Most conversations
fit in one segment. In each later segment of a long conversation, the first digest also covers all
preceding turns, so two paths share a prefix only if their conversations match from the first turn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    unhex,
    when,
)

from barlake.llm.frames import materialize_table, materialize_with_total, sanitize_text
from barlake.llm.trie_intervals import DIGEST_BYTES, SIZE_BYTES
from barlake.operators.conform import union_all
from barlake.operators.joins import skew_join
from barlake.session import get_task_slots

TURNS_PER_SEGMENT = 4096

_TURNS_PER_RANGE = 1 << 21

# This many hex digits always fit in a bigint.
_WORD_DIGITS = 15


def build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, turns_per_segment: int
) -> DataFrame:
    """Return one row per conversation segment.

    The columns are `conv_id`, `stretch` (the zero-based segment index), `path`, `continues`
    (whether another segment follows) and `n_turns` (the conversation's total turn count).
    """
    records = materialize_table(_encode_turns(turns), "turn-records")
    turn_counts = (
        records.groupBy("conv_id").count().filter(col("count") > turns_per_segment)
    )
    long_convs, n_long_turns = materialize_with_total(
        turn_counts, "long-conversations", col("count")
    )
    short_records = records
    if conversations is not None:
        short_records = union_all(
            [records, conversations.select(_conv_id()).dropna().distinct()]
        )
    if not n_long_turns:
        return _pack_segments(short_records.withColumn("stretch", lit(0)))

    short_records = skew_join(
        short_records, long_convs.drop("count"), "conv_id", "left_anti"
    )
    indexed = _with_turn_positions(
        skew_join(records, long_convs.drop("count"), "conv_id"), n_long_turns
    )
    segmented = indexed.withColumn("stretch", expr(f"position div {turns_per_segment}"))
    return union_all(
        [
            _pack_segments(short_records.withColumn("stretch", lit(0))),
            _link_segments(_pack_segments(segmented)),
        ]
    )


def range_partition_and_index(
    df: DataFrame, n_partitions: int, *sort_cols: str
) -> DataFrame:
    """Range-partition and sort, adding the partition id (`range`) and a row index (`place`).

    `place` is consecutive within each partition.
    """
    sorted_df = df.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.withColumns(
        {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    )


def _conv_id() -> Column:
    return col("conv_id").cast("bigint").alias("conv_id")


def _digest(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 2 * DIGEST_BYTES))


def _encode_turns(turns: DataFrame) -> DataFrame:
    sanitized = turns.select(
        _conv_id(), "turn", sanitize_text("role"), sanitize_text("text")
    )
    digest = _digest(concat_ws(":", octet_length("role"), "role", "text"))
    size = unhex(lpad(F.hex(octet_length("text")), 2 * SIZE_BYTES, "0"))
    record = concat(digest, size).alias("record")
    return sanitized.dropna(subset="conv_id").select("conv_id", "turn", record)


def _with_turn_positions(records: DataFrame, n_turns: int) -> DataFrame:
    """Add each turn's zero-based `position` in its conversation, using a distributed sort."""
    n_partitions = max(
        get_task_slots(records.sparkSession), n_turns // _TURNS_PER_RANGE
    )
    # A unique tiebreaker lets even a heavily duplicated row spread over several partitions.
    with_ids = materialize_table(
        records.withColumn("copy", monotonically_increasing_id()), "long-turns"
    )
    sorted_df = range_partition_and_index(
        with_ids, n_partitions, "conv_id", "turn", "record", "copy"
    )
    sorted_df = materialize_table(sorted_df.drop("copy"), "ordered-turns")

    range_stats = sorted_df.groupBy("conv_id", "range").agg(
        count("*").alias("turns"), F.min("place").alias("first_place")
    )
    prior_turns = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - col("turns")
    offsets = range_stats.select(
        "conv_id", "range", (prior_turns - col("first_place")).alias("shift")
    )
    with_offsets = sorted_df.join(offsets, ["conv_id", "range"])
    return with_offsets.withColumn("position", col("place") + col("shift"))


def _pack_segments(records: DataFrame) -> DataFrame:
    """Aggregate turns into one row per segment, treating each as a complete conversation."""
    record = when(
        col("record").isNotNull(), struct("turn", F.hex("record").alias("hex"))
    )
    path = unhex(array_join(sort_array(collect_list(record))["hex"], ""))
    packed = records.groupBy("conv_id", "stretch").agg(
        count("record").alias("n_turns"), path.alias("path")
    )
    return packed.withColumn("continues", lit(False))


def _link_segments(segments: DataFrame) -> DataFrame:
    """Chain each segment's first digest to the preceding segments.

    Only a few numeric columns per segment pass through the window, not the paths themselves.
    """
    segment_hash = sha2(concat_ws(":", "stretch", sha2("path", 256)), 256)
    hash_words = {
        name: conv(substring(segment_hash, start, _WORD_DIGITS), 16, 10).cast("bigint")
        for name, start in (("high", 1), ("low", 1 + _WORD_DIGITS))
    }
    segments = materialize_table(segments.withColumns(hash_words), "stretches")

    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    links = segments.select(
        "conv_id",
        "stretch",
        concat_ws(
            ":", *(bit_xor(name).over(preceding_window) for name in hash_words)
        ).alias("stem"),
        F.sum("n_turns").over(conv_window).alias("n_turns"),
        (col("stretch") < F.max("stretch").over(conv_window)).alias("continues"),
    )
    linked = segments.select("conv_id", "stretch", "path").join(
        links, ["conv_id", "stretch"]
    )
    first_digest = _digest(
        concat_ws("/", "stem", F.hex(substring("path", 1, DIGEST_BYTES)))
    )
    chained_path = concat(first_digest, substr("path", lit(DIGEST_BYTES + 1)))
    path = when(col("stretch") > 0, chained_path).otherwise(col("path"))
    return linked.withColumn("path", path).drop("stem")
