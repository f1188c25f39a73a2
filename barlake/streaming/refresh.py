"""Run the daily refresh as a streaming job over landed loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring
from pyspark.sql.types import StringType, StructField, StructType

from barlake.operators.versions import get_latest_non_empty_bars
from barlake.schemas import LANDED_BARS, MERGED_BARS
from barlake.storage.keyed import KeyedTable
from barlake.storage.refreshed import RefreshedLake, CompactionPolicy
from barlake.streaming.landing import (
    TriggerConfig,
    read_landing_stream,
    await_streams,
    start_foreach_batch,
    start_merge_stream,
)


def daily_refresh(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
    upkeep: CompactionPolicy = CompactionPolicy(),
) -> DataFrame:
    """Append each landed row to a lake exactly once and return the latest bar per symbol and day.

    Loads may arrive out of order. The stream compacts the lake according to `upkeep`, so file count
    and read cost do not grow with the number of loads; see `storage.refreshed`.
    """
    loads = read_landing_stream(spark, landing, LANDED_BARS, pace)
    await_streams(
        start_foreach_batch(loads, RefreshedLake(target, upkeep).add, checkpoint, pace)
    )
    return read_latest_bars(spark, target)


def read_latest_bars(
    spark: SparkSession, target: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the row with the highest `load_id` per symbol and day from a `daily_refresh` lake."""
    return RefreshedLake(target).newest(spark, start, end)


def read_refreshed(spark: SparkSession, target: str) -> DataFrame:
    """Read all rows that `daily_refresh` has appended to a lake."""
    return RefreshedLake(target).rows(spark)


def stream_price_upsert(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert landed loads into a table with one row per bar, and return that table.

    Empty bars never overwrite known prices. The table is partitioned by month because a load covers
    all symbols but only the trailing month: a merge rewrites two partitions, not the full history.
    """
    table = _merged_table(target)

    def merge_batch(batch_df: DataFrame) -> None:
        table.merge(_with_month(get_latest_non_empty_bars(batch_df)), _merge_bars)

    loads = read_landing_stream(spark, landing, LANDED_BARS, pace)
    await_streams(start_merge_stream(loads, merge_batch, checkpoint, pace))
    return read_merged(spark, target)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `stream_price_upsert`."""
    return _merged_table(target).read(spark).drop("month")


def _merged_table(path: str) -> KeyedTable:
    return KeyedTable(
        path, StructType([*MERGED_BARS, StructField("month", StringType())]), "month"
    )


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", substring("date", 1, 7))


def _merge_bars(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _with_month(get_latest_non_empty_bars(stored.unionByName(changes)))
