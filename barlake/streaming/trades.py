"""Maintain tables from the live trade feed, where trades may be duplicated or arrive days late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    concat_ws,
    count,
    lit,
    lpad,
    pmod,
    split,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from barlake.functions.days import interval_start, iso_day
from barlake.operators.joins import skew_join
from barlake.operators.trades import (
    closing_trades,
    intraday_bars,
    merge_closing_trades,
    get_priced_trades,
)
from barlake.schemas import INTRADAY_BARS, LAST_TRADES, TICKS, TRADES
from barlake.storage.files import child, list_partition_keys
from barlake.storage.inventory import FILE_LISTING_SCHEMA
from barlake.storage.keyed import KeyedTable, upsert_by_key
from barlake.storage.partitioned import (
    partitioned_append,
    prepare_for_writing,
    replace_partitions,
)
from barlake.streaming.landing import (
    TriggerConfig,
    read_landing_stream,
    await_streams,
    start_merge_stream,
)

LOG_FILES = 16

# Assumed file size when estimating how many files an hourly log partition needs.
# Set well below what a single task writes.
_LOG_FILE_BYTES = 8 * 2**20

# The last-trade table is hash-partitioned so that a batch need not rewrite the whole table.
_NUM_SHARDS = 8


def stream_intraday_bars(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
    minutes: int = 5,
    log_files: int = LOG_FILES,
) -> DataFrame:
    """Maintain and return an intraday bar table that stays exact with late and duplicate trades.

    A watermark cannot guarantee this, and streaming state holding every trade would be unbounded.
    Trades are instead logged to Parquet in the checkpoint directory. Both the log and the table are
    partitioned by bar start hour. A batch reads back only the existing partitions it affects, and
    builds bars for new hours from its own trades. A replayed batch logs duplicates, which are
    counted once. An affected log partition with more than `log_files` excess files is compacted
    and deduplicated.
    """
    trade_log = child(checkpoint, "trades")
    table = _bar_table(target)

    def merge_batch(batch_df: DataFrame) -> None:
        # Recover first: an interrupted compaction can leave an hour's partition directory missing.
        prepare_for_writing(batch_df.sparkSession, trade_log, "hour")
        logged_hours = list_partition_keys(batch_df.sparkSession, trade_log, "hour")
        start = interval_start(col("traded_at"), minutes)
        trades = batch_df.withColumn("hour", _format_hour_key(start))
        if not partitioned_append(trades, trade_log, by="hour"):
            return
        if hours := _find_affected_hours(trades, logged_hours):
            is_existing_hour = array_contains(
                split(lit(",".join(hours)), ","), col("hour")
            )
            logged_trades = _reopened(
                batch_df.sparkSession, trade_log, hours, log_files
            )
            logged_trades = _filter_to_affected_bars(
                logged_trades, trades.filter(is_existing_hour), start
            )
            trades = trades.filter(~is_existing_hour).unionByName(
                logged_trades.select(*trades.columns)
            )
        bars = intraday_bars(trades, minutes).withColumn(
            "hour", _format_hour_key(col("bar_start"))
        )
        table.merge(bars, upsert_by_key("ticker", "bar_start"))

    trade_stream = get_priced_trades(read_landing_stream(spark, landing, TICKS, pace))
    await_streams(
        start_merge_stream(trade_stream, merge_batch, child(checkpoint, "stream"), pace)
    )
    return read_intraday_bars(spark, target)


def read_intraday_bars(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `stream_intraday_bars`."""
    return _bar_table(target).read(spark).drop("hour")


def stream_last_trade(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return a table of each symbol's last trade and that day's price range.

    Each batch is hash-aggregated to one row per symbol and day, and only those rows are sorted.
    The table is the only state, and the merge is idempotent and order-independent, so batches can
    be replayed and a lost checkpoint can be replaced with a new one.
    """

    def keep_latest(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return _with_shard(merge_closing_trades(stored.unionByName(changes)))

    def merge_batch(batch_df: DataFrame) -> None:
        changes = _with_shard(merge_closing_trades(closing_trades(batch_df)))
        _last_trade_table(target).merge(changes, keep_latest)

    trade_stream = get_priced_trades(read_landing_stream(spark, landing, TICKS, pace))
    await_streams(
        start_merge_stream(trade_stream, merge_batch, child(checkpoint, "stream"), pace)
    )
    return read_last_trades(spark, target)


def read_last_trades(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `stream_last_trade`."""
    return _last_trade_table(target).read(spark).drop("shard")


def _find_affected_hours(trades: DataFrame, logged_hours: set[str]) -> list[str]:
    batch_hours = trades.select("hour").distinct().collect() if logged_hours else []
    return [row.hour for row in batch_hours if row.hour in logged_hours]


def _reopened(
    spark: SparkSession, trade_log: str, hours: list[str], log_files: int
) -> DataFrame:
    """Read the logged trades for `hours`, compacting if needed, without listing other partitions."""

    def read_partitions(
        hours: list[str], file_format: str, schema: StructType
    ) -> DataFrame:
        reader = (
            spark.read.format(file_format)
            .option("basePath", trade_log)
            .schema(_with_hour(schema))
        )
        return reader.load([child(trade_log, f"hour={hour}") for hour in hours])

    excess_files = (count("*") - ceil(F.sum("length") / _LOG_FILE_BYTES)).alias("spare")
    files = read_partitions(
        hours, "binaryFile", StructType.fromDDL(FILE_LISTING_SCHEMA)
    )
    if (
        hours_to_compact := files.groupBy("hour")
        .agg(excess_files)
        .filter(col("spare") > log_files)
        .collect()
    ):
        trades_to_compact = read_partitions(
            [row.hour for row in hours_to_compact], "parquet", TRADES
        )
        replace_partitions(trades_to_compact.distinct(), trade_log, "hour")
    return read_partitions(hours, "parquet", TRADES)


def _filter_to_affected_bars(
    logged_trades: DataFrame, new_trades: DataFrame, start: Column
) -> DataFrame:
    affected_keys = new_trades.select("ticker", start.alias("bar_start")).distinct()
    keyed_trades = logged_trades.withColumn("bar_start", start)
    return skew_join(
        keyed_trades,
        affected_keys,
        affected_keys.columns,
        "left_semi",
        spread_by=["trade_id"],
    )


def _with_hour(schema: StructType) -> StructType:
    return StructType([*schema, StructField("hour", StringType())])


def _format_hour_key(timestamp: Column) -> Column:
    return concat_ws(
        "_", iso_day(timestamp), lpad(F.hour(timestamp).cast("string"), 2, "0")
    )


def _bar_table(path: str) -> KeyedTable:
    return KeyedTable(path, _with_hour(INTRADAY_BARS), "hour")


def _with_shard(trades: DataFrame) -> DataFrame:
    return trades.withColumn("shard", pmod(F.hash("ticker"), lit(_NUM_SHARDS)))


def _last_trade_table(path: str) -> KeyedTable:
    schema = StructType([*LAST_TRADES, StructField("shard", IntegerType())])
    return KeyedTable(path, schema, "shard")
