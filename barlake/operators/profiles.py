"""Key profiles: small frequency tables that identify hot keys with too many rows for one task.

A profile contains the key columns and `key_rows`, the estimated row count per key. It only affects
how a join is distributed, so an approximate or stale profile, or one from a similar table, gives
the same results. Profiles can be persisted like any table and combined across loads with a union.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

KEY_ROWS_COLUMN = "key_rows"

ROWS_PER_TASK = 100_000

# Expected sample size for a key that fills one task, giving a row count error of about 10%.
_SAMPLES_PER_TASK = 100

Keys = str | Sequence[str]


def normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def build_key_profile(
    df: DataFrame, keys: Keys, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Estimate row counts for keys, including null, with at least 10% of `rows_per_task` rows.

    Reads only the key columns and counts a sample of the rows (1 in 1,000 by default).
    """
    key_columns = normalize_keys(keys)
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sampled = df.select(*key_columns).sample(fraction=sample_fraction, seed=0)
    estimated_rows = F.round(count("*") / sample_fraction).cast("bigint")
    key_counts = sampled.groupBy(*key_columns).agg(
        estimated_rows.alias(KEY_ROWS_COLUMN)
    )
    return key_counts.filter(col(KEY_ROWS_COLUMN) * 10 >= rows_per_task)


def build_uniform_profile(df: DataFrame, keys: Keys) -> DataFrame:
    """Return an empty profile for data that cannot be skewed, such as one row per symbol and day."""
    return build_key_profile(df.limit(0), keys)


def get_hot_keys(
    profile: DataFrame, keys: Keys, row_threshold: int, max_keys: int
) -> DataFrame | None:
    """Return the top `max_keys` keys with more than `row_threshold` rows, or None if there are none.

    The keys are collected eagerly so both sides of a join, and any retries, use the same estimates.
    """
    totals = profile.groupBy(*normalize_keys(keys)).agg(
        F.sum(KEY_ROWS_COLUMN).alias(KEY_ROWS_COLUMN)
    )
    hot_keys = (
        totals.filter(col(KEY_ROWS_COLUMN) > row_threshold)
        .orderBy(desc(KEY_ROWS_COLUMN))
        .limit(max_keys)
    )
    collected_keys = hot_keys.toArrow()
    return (
        profile.sparkSession.createDataFrame(collected_keys, hot_keys.schema)
        if len(collected_keys)
        else None
    )
