"""Deduplicate the bar versions produced by overlapping loads.

Every strategy is an aggregation, so duplicates are reduced map-side, before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from barlake.functions.bars import is_empty_bar
from barlake.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    OHLCV_COLUMNS,
    LOADED_BARS,
    MERGED_BARS,
)

_MIN_LOAD_ID = -(2**63)


def newest_bars(bars: DataFrame) -> DataFrame:
    """Return the row with the highest `load_id` per ticker and date. Null IDs rank lowest."""
    version = coalesce("load_id", lit(_MIN_LOAD_ID))
    latest_values = [
        max_by(column, version).alias(column) for column in (*OHLCV_COLUMNS, "load_id")
    ]
    return bars.groupBy(*BAR_KEY).agg(*latest_values).select(*LOADED_BARS.names)


def changed_bars(bars: DataFrame, is_new: Column) -> DataFrame:
    """Return the latest version of each bar that the rows matching `is_new` insert or update.

    `change` is `added` or `corrected`, and corrected bars include `previous_load_id` and
    `previous_close`. A new row is not a change if it has the same values or is from an older load.
    """
    version = coalesce("load_id", lit(_MIN_LOAD_ID))
    columns = (*OHLCV_COLUMNS, "load_id")
    comparison_df = bars.groupBy(*BAR_KEY).agg(
        *(max_by(column, version).alias(column) for column in columns),
        *(
            max_by(column, when(~is_new, version)).alias(f"previous_{column}")
            for column in columns
        ),
        when(bool_and(is_new), "added").otherwise("corrected").alias("change"),
    )
    values_differ = struct(*OHLCV_COLUMNS) != struct(
        *(f"previous_{field}" for field in OHLCV_COLUMNS)
    )
    changed_df = comparison_df.filter((col("change") == "added") | values_differ)
    return changed_df.select(
        *LOADED_BARS.names, "change", "previous_load_id", "previous_close"
    )


def deduplicate_by_max_volume(bars: DataFrame) -> DataFrame:
    """Keep the highest-volume row per ticker and date, for use when load order is unknown.

    Volume only grows as late trades are reported, so the highest is assumed to be the latest.
    Ties are broken by close, open, high and low, with null lowest and NaN highest.
    """
    max_volume_bar = F.max(struct("volume", "close", "open", "high", "low")).alias(
        "bar"
    )
    return (
        bars.groupBy(*BAR_KEY)
        .agg(max_volume_bar)
        .select(*BAR_KEY, "bar.*")
        .select(*BAR_COLUMNS)
    )


def get_latest_non_empty_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate like `newest_bars`, but keep an empty bar only if no load had values.

    The result includes each bar's first and last load IDs. It can be passed back in with more
    rows for an incremental merge, and the merge order does not affect the result.
    """
    if "first_load_id" not in bars.columns:
        load_id = col("load_id")
        bars = bars.withColumns({"first_load_id": load_id, "last_load_id": load_id})
    non_empty_load_id = when(~is_empty_bar(), col("load_id"))
    return (
        bars.groupBy(*BAR_KEY)
        .agg(
            *(max_by(field, non_empty_load_id).alias(field) for field in OHLCV_COLUMNS),
            coalesce(F.max(non_empty_load_id), F.max("load_id")).alias("load_id"),
            F.min("first_load_id").alias("first_load_id"),
            F.max("last_load_id").alias("last_load_id"),
        )
        .select(*MERGED_BARS.names)
    )


def count_row_copies(bars: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return bars.groupBy(*BAR_COLUMNS).agg(count("*").alias("copies"))
