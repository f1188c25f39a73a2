"""The price lake: bars stored as Parquet, with one `ticker=<symbol>` partition per symbol."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, year
from pyspark.sql.types import StringType, StructField, StructType

from barlake.operators.filters import Watchlist, trailing_period, filter_by_watchlist
from barlake.operators.profiles import build_key_profile
from barlake.operators.versions import (
    count_row_copies,
    deduplicate_by_max_volume,
    newest_bars,
)
from barlake.schemas import BAR_KEY, BARS, LOADED_BARS
from barlake.storage.keyed import KeyedTable
from barlake.storage.partitioned import partitioned_append, read_partitioned

log = logging.getLogger(__name__)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a lake, including duplicates from overlapping loads."""
    return read_partitioned(spark, path, BARS)


def append_bars(bars_df: DataFrame, path: str) -> int:
    """Append bars to a lake, dropping any extra columns, and return the number of rows written."""
    row_count = partitioned_append(bars_df.select(*BARS.names), path)
    log.info("appended %d rows to %s", row_count, path)
    return row_count


def read_watchlist_month(
    spark: SparkSession, path: str, watchlist: Watchlist, as_of: date
) -> DataFrame:
    """Read the watchlist's trailing month, deduplicating identical rows and counting them in `copies`.

    Partitions of other symbols are pruned, and the date filter is pushed down to the file scan.
    """
    month_df = trailing_period(read_lake(spark, path), as_of)
    return filter_by_watchlist(
        count_row_copies(month_df), watchlist, build_key_profile(month_df, "ticker")
    )


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a price table: a deduplicated lake that records the `load_id` of each bar."""
    return _price_table(path).read(spark).drop("quarter")


def bootstrap_price_table(stored: DataFrame, path: str) -> None:
    """Initialize a price table from the rows of an append-only lake. Any load supersedes them."""
    initial_df = deduplicate_by_max_volume(stored).withColumn(
        "load_id", lit(None).cast("bigint")
    )
    _price_table(path).merge(
        _with_quarter(initial_df), _merge_latest, _filter_newer_changes
    )


def upsert_loads(loads_df: DataFrame, path: str) -> None:
    """Upsert loads into a price table, keeping the entire row with the highest `load_id` per bar.

    The upsert is idempotent, does not depend on load order and never deletes a bar. Each symbol is
    subpartitioned by quarter, and only quarters that receive a newer bar are rewritten.
    """
    _price_table(path).merge(
        _with_quarter(newest_bars(loads_df)), _merge_latest, _filter_newer_changes
    )


def _price_table(path: str) -> KeyedTable:
    schema = StructType([*LOADED_BARS, StructField("quarter", StringType())])
    return KeyedTable(path, schema, ("ticker", "quarter"))


def _with_quarter(bars_df: DataFrame) -> DataFrame:
    bar_date = col("date").try_cast("date")
    quarter = concat(
        year(bar_date).cast("string"), lit("Q"), F.quarter(bar_date).cast("string")
    )
    return bars_df.withColumn("quarter", coalesce(quarter, lit("undated")))


def _merge_latest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _with_quarter(newest_bars(stored.unionByName(changes)))


def _filter_newer_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    stored_versions_df = stored.select(*BAR_KEY, struct("load_id").alias("held"))
    # Wrapping load_id in a struct makes null compare as the lowest value.
    is_newer = col("held").isNull() | (struct("load_id") > col("held"))
    return (
        changes.join(stored_versions_df, list(BAR_KEY), "left")
        .filter(is_newer)
        .drop("held")
    )
