"""Version history and point-in-time snapshots of bars across loads."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from barlake.functions.bars import bar_values
from barlake.schemas import BAR_KEY, OHLCV_COLUMNS, LOADED_BARS


def bar_revisions(landed: DataFrame) -> DataFrame:
    """Return one row per bar version, with the range of loads in which it was valid (SCD Type 2).

    Reverting to earlier values creates a new version, and `to_load_id` is null for the current one.
    All windows share the same partitioning and ordering, over at most one row per bar and load.
    """
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("load_id")
    unbounded_window = bar_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        landed.select(*LOADED_BARS.names)
        .distinct()
        .withColumns(
            {
                "differs": ~lag(bar_values()).over(bar_window).eqNullSafe(bar_values()),
                "place": row_number().over(bar_window),
                "places": count("*").over(unbounded_window),
            }
        )
        .filter("differs")
    )
    next_version_row = coalesce(lead("place").over(bar_window), col("places") + 1)
    return version_starts.select(
        *BAR_KEY,
        row_number().over(bar_window).alias("version"),
        col("load_id").alias("from_load_id"),
        lead("load_id").over(bar_window).alias("to_load_id"),
        (next_version_row - col("place")).alias("loads"),
        *OHLCV_COLUMNS,
    )


def bars_as_known(landed: DataFrame, as_of: datetime) -> DataFrame:
    """Return each bar as of a wall-clock time, with a `revised_later` flag.

    Loads that landed after `as_of` are excluded from the snapshot, even if their ID is lower.
    """
    is_visible = col("landed_at") <= lit(as_of.isoformat()).cast("timestamp_ntz")
    visible_load_id = when(is_visible, col("load_id"))
    latest_values = struct(
        *(max_by(field, "load_id").alias(field) for field in OHLCV_COLUMNS)
    )
    bars = landed.groupBy(*BAR_KEY).agg(
        *(max_by(field, visible_load_id).alias(field) for field in OHLCV_COLUMNS),
        F.max(visible_load_id).alias("load_id"),
        latest_values.alias("final"),
    )
    is_revised = ~col("final").eqNullSafe(bar_values())
    visible_bars = bars.filter(col("load_id").isNotNull())
    return visible_bars.select(*LOADED_BARS.names, is_revised.alias("revised_later"))
