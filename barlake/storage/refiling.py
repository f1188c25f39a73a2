"""Remap a lake's bars from retired tickers to each symbol's current ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    max_by,
    sort_array,
    struct,
)

from barlake.corporate.symbols import resolve_symbol_changes
from barlake.operators.joins import filter_by_keys, skew_join
from barlake.schemas import REMAPPED_BARS
from barlake.storage.partitioned import (
    prepare_for_writing,
    read_partitioned,
    replace_partitions,
)
from barlake.storage.scratch import (
    new_scratch_path,
    materialize,
    materialize_with_count,
    scratch_scope,
)


def read_remapped_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a lake, each with the `original_ticker` it was first stored under."""
    df = read_partitioned(spark, path, REMAPPED_BARS)
    return df.withColumn("original_ticker", coalesce("original_ticker", "ticker"))


def refile_renamed_symbols(
    spark: SparkSession, path: str, symbol_changes: DataFrame
) -> int:
    """Consolidate each symbol's history into one partition and return the number of rows written.

    Each bar is mapped through the first change that retired its ticker after the bar's date, then
    through the rest of that rename chain. The lookup uses only the original ticker, so the
    operation is idempotent even when tickers are reused. Duplicates are preserved. Unaffected
    partitions are not rewritten, and emptied partitions are moved aside as described in
    `replace_partitions`. Compaction and volume type repair preserve the original tickers.
    """
    prepare_for_writing(spark, path)
    with scratch_scope():
        ticker_mapping = materialize(
            _build_ticker_mapping(symbol_changes), new_scratch_path(spark, "routes")
        )
        lake_df = read_remapped_lake(spark, path)
        ticker_dates = lake_df.select("ticker", "original_ticker", "date").distinct()
        dates_to_remap = _with_destination(ticker_dates, ticker_mapping).filter(
            col("destination") != col("ticker")
        )
        partition_moves = dates_to_remap.select("ticker", "destination").distinct()
        partition_moves, move_count = materialize_with_count(
            partition_moves, new_scratch_path(spark, "moves")
        )
        if not move_count:
            return 0
        affected_tickers = partition_moves.select(
            explode(array("ticker", "destination")).alias("ticker")
        )
        affected_df = _with_destination(
            filter_by_keys(lake_df, affected_tickers, "ticker"), ticker_mapping
        )
        remapped_df = affected_df.withColumn("ticker", col("destination")).select(
            *REMAPPED_BARS.names
        )
        return replace_partitions(
            remapped_df, path, vacating=partition_moves.select("ticker")
        )


def _build_ticker_mapping(symbol_changes: DataFrame) -> DataFrame:
    """Map each old ticker to a sorted array of (change date, current ticker), one per date."""
    change_date = col("changed_on").cast("string").alias("day")
    daily_changes = (
        resolve_symbol_changes(symbol_changes)
        .groupBy(col("old_ticker").alias("original_ticker"), change_date)
        .agg(max_by("current_ticker", "change_id").alias("leads_to"))
    )
    sorted_changes = sort_array(collect_list(struct("day", "leads_to")))
    return daily_changes.groupBy("original_ticker").agg(sorted_changes.alias("route"))


def _with_destination(df: DataFrame, ticker_mapping: DataFrame) -> DataFrame:
    next_change = get(F.filter("route", lambda change: change.day > col("date")), 0)
    joined_df = skew_join(df, ticker_mapping, "original_ticker", "left")
    return joined_df.withColumn(
        "destination", coalesce(next_change.leads_to, "original_ticker")
    )
