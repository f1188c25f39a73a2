"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from barlake.functions.names import quoted
from barlake.operators.profiles import (
    KEY_ROWS_COLUMN,
    ROWS_PER_TASK,
    Keys,
    get_hot_keys,
    normalize_keys,
    build_key_profile,
)
from barlake.session import get_shuffle_partitions
from barlake.storage.scratch import new_scratch_path, materialize

# Only the N most frequent keys are salted. Any other key has less than 1/N of the rows.
MAX_HOT_KEYS = 10_000

# A few salts per partition distribute a key evenly; more would only replicate extra lookup rows.
_SALTS_PER_PARTITION = 4

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_salts"
_BYTES_PER_KEY = 32

# Logical plan nodes for narrow transformations that run inside the JVM without a shuffle.
_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "Union"}


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, or a negative value if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= get_broadcast_threshold(df)


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a small result of a large input if its size estimate would prevent a broadcast."""
    if is_broadcastable(df):
        return df
    return materialize(df, new_scratch_path(df.sparkSession, "lookup"))


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a lookup table.

    `how` is inner, left, left_semi or left_anti. A small lookup table is left for Spark to broadcast.
    Otherwise, keys with more than `rows_per_task` rows are salted with a hash of `spread_by`
    (default: the scalar non-key columns), and only the lookup rows for those keys are replicated.
    If there are no columns to hash, the source partition ID is used.

    Hot keys come from `profile` (see `build_key_profile`), in which case `df` is read only once.
    Without a profile, the key columns are sampled first. If computing the keys involves a shuffle
    or Python code, `df` is materialized before sampling to avoid recomputation.
    """
    keys = normalize_keys(on)
    hot_keys = None
    if not is_broadcastable(lookup_df):
        if profile is None:
            if not _is_simple_scan(df.select(*keys)):
                df = materialize(df, new_scratch_path(df.sparkSession, "joining"))
            profile = build_key_profile(df, keys, rows_per_task)
        hot_keys = get_hot_keys(profile, keys, rows_per_task, MAX_HOT_KEYS)
    if hot_keys is None:
        joined = df.join(lookup_df, keys, how)
    else:
        max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        salt_count = least(ceil(col(KEY_ROWS_COLUMN) / rows_per_task), lit(max_salts))
        joined = _salted_join(
            df,
            lookup_df,
            hot_keys.select(*keys, salt_count.alias(_SALT_COUNT_COLUMN)),
            how,
            spread_by,
        )
    return joined.select(
        *df.columns, *(c for c in joined.columns if c not in df.columns)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, profile: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose key appears in `keys_df`. Duplicates in `keys_df` have no effect.

    A large table often has few distinct keys, so their size is measured and they are broadcast if
    they fit, which avoids shuffling `df`. If `keys_df` is file-backed, Spark also prunes partitions
    for other keys. Key sets too large to broadcast fall back to `skew_join` with `profile`.

    Call this after aggregating by the key rather than before. Spark pushes a broadcast filter down
    to the scan automatically, and a non-broadcast join then shuffles only the aggregated rows.
    """
    # Unlike a null check, a comparison makes Spark consider dynamic partition pruning.
    distinct_keys = keys_df.select(key).filter(col(key).cast("string") >= "").distinct()
    if not is_broadcastable(distinct_keys) and _keys_fit_broadcast(distinct_keys, key):
        return df.join(broadcast(distinct_keys), key, "left_semi").select(*df.columns)
    return skew_join(df, distinct_keys, key, "left_semi", profile=profile)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: DataFrame,
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    keys = hot_keys.drop(_SALT_COUNT_COLUMN).columns
    hot_keys = broadcast(hot_keys)
    salt_count = coalesce(_SALT_COUNT_COLUMN, lit(1))
    scalar_columns = [
        quoted(name)
        for name, data_type in df.dtypes
        if name not in keys and "<" not in data_type
    ]
    row_hash = xxhash64(*(spread_by or scalar_columns or [spark_partition_id()]))
    salted = df.join(hot_keys, keys, "left").withColumn(
        _SALT_COLUMN, pmod(row_hash, salt_count)
    )
    replicated = lookup_df.join(hot_keys, keys, "left").withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted.drop(_SALT_COUNT_COLUMN)
        .join(replicated.drop(_SALT_COUNT_COLUMN), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def _is_simple_scan(df: DataFrame) -> bool:
    """Return whether `df` is cheap to re-read: a file or cache scan with only narrow operations."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        child_nodes = [children.apply(i) for i in range(children.size())]
        if child_nodes and node.nodeName() not in _NARROW_PLAN_NODES:
            return False
        stack += child_nodes
    return True


def _keys_fit_broadcast(keys_df: DataFrame, key: str) -> bool:
    threshold = get_broadcast_threshold(keys_df)
    total_bytes = F.sum(octet_length(col(key).cast("string")) + _BYTES_PER_KEY)
    return threshold >= 0 and (keys_df.agg(total_bytes).first()[0] or 0) <= threshold
