"""Skew-tolerant sliding window aggregates.

Spark processes each window partition in a single task. A bounded frame only needs nearby rows, so
large partitions are split into chunks that overlap their neighbors at the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from barlake.operators.joins import MAX_HOT_KEYS
from barlake.operators.profiles import (
    KEY_ROWS_COLUMN,
    ROWS_PER_TASK,
    get_hot_keys,
    build_key_profile,
)
from barlake.session import get_shuffle_partitions
from barlake.storage.scratch import new_scratch_path, materialize

_PLACE = "_place"
_STRETCH = "_stretch"
_OWN = "_own"

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def add_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    aggregates: Mapping[str, Column],
    rows_per_task: int = ROWS_PER_TASK,
    distinct: bool = False,
) -> DataFrame:
    """Add aggregates over a frame of `reach` preceding to `reach` following rows within each key.

    `order` must have no ties. With `distinct`, duplicate rows are dropped. Deduplicating here
    rather than upstream avoids a shuffle during hot key detection.
    """
    prepare = (
        (lambda subset: subset.distinct()) if distinct else (lambda subset: subset)
    )
    hot_keys = get_hot_keys(
        build_key_profile(df, keys, rows_per_task), keys, rows_per_task, MAX_HOT_KEYS
    )
    single_chunk_columns = {_STRETCH: lit(0), _OWN: lit(True)}
    if hot_keys is None:
        chunked_df = prepare(df).withColumns(single_chunk_columns)
    else:
        hot_keys = broadcast(hot_keys.drop(KEY_ROWS_COLUMN))
        regular_df, skewed_df = (
            prepare(df.join(hot_keys, list(keys), how)) for how in ("anti", "semi")
        )
        chunks = _assign_overlapping_chunks(
            skewed_df, [*keys, *order], reach, max(rows_per_task, reach)
        )
        chunked_df = regular_df.withColumns(single_chunk_columns).unionByName(chunks)
    window = (
        Window.partitionBy(*keys, _STRETCH).orderBy(*order).rowsBetween(-reach, reach)
    )
    windowed_df = chunked_df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    return windowed_df.filter(_OWN).select(*df.columns, *aggregates)


def _assign_overlapping_chunks(
    df: DataFrame, order: Sequence[str], reach: int, chunk_size: int
) -> DataFrame:
    """Assign each row to a primary chunk and replicate it to other chunks within `reach` rows."""
    first, primary, last = (
        F.expr(f"({_PLACE} + {offset}) DIV {chunk_size}")
        for offset in (-reach, 0, reach)
    )
    replicated_df = _add_row_numbers(df, order).withColumn(
        _STRETCH, explode(sequence(first, last))
    )
    return replicated_df.withColumn(_OWN, col(_STRETCH) == primary).drop(_PLACE)


def _add_row_numbers(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number rows consecutively across sorted range partitions, collecting only their counts."""
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(spark), *order
    ).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumn(_PLACE, monotonically_increasing_id())
    indexed_df = materialize(indexed_df, new_scratch_path(spark, "sorted"))
    partition_id = shiftright(_PLACE, _ROW_BITS)
    offsets = [0] * get_shuffle_partitions(spark)
    total = 0
    for index, count in sorted(indexed_df.groupBy(partition_id).count().collect()):
        offsets[index], total = total - (index << _ROW_BITS), total + count
    offset = lit(offsets).cast("array<bigint>")[partition_id.cast("int")]
    return indexed_df.withColumn(_PLACE, col(_PLACE) + offset)
