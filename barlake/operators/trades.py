"""Build bars from single trades, and pick first and last trades."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
)

from barlake.functions.days import interval_start
from barlake.functions.numbers import is_finite
from barlake.schemas import BAR_COLUMNS, LAST_TRADES, TRADES

ROUND_LOT = 100

# Each microsecond gets 10 ** 20 places, which is room for every bigint.
_SORT_KEY_UNITS_PER_SECOND = Decimal(10**26)

_TRADE_COLUMNS = ("traded_at", "trade_id", "price", "shares")


def is_odd_lot() -> Column:
    """True for a trade of less than a round lot."""
    return col("shares").between(1, ROUND_LOT - 1)


def get_priced_trades(ticks: DataFrame) -> DataFrame:
    """The trades that have a finite price, with the columns that bars are made of.

    In a feed without sizes each trade counts as one share, so a bar's volume is its trade count.
    """
    if "shares" not in ticks.columns:
        ticks = ticks.withColumn("shares", lit(1).cast("bigint"))
    return ticks.filter(is_finite("price")).select(*TRADES.names)


def intraday_sort_key() -> Column:
    """One exact number that orders a day's trades by `traded_at` and then `trade_id`, null first.

    Unlike a struct of the two it has a fixed width. An aggregation can therefore keep it in a hash
    table and update it in place, where it would otherwise have to sort all trades.
    """
    midnight = col("traded_at").cast("date").cast("timestamp_ntz")
    seconds = coalesce(
        (col("traded_at") - midnight).cast("decimal(11, 6)"), lit(Decimal(-1))
    )
    return seconds * lit(_SORT_KEY_UNITS_PER_SECOND) + coalesce(
        "trade_id", lit(-(2**63))
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """One bar per ticker and calendar day, with the number of trades behind it."""
    bars = _bars(ticks, col("traded_at").cast("date").alias("date"))
    return bars.select(*BAR_COLUMNS, "trades")


def intraday_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """One bar per ticker and interval, named by its `bar_start`. Intervals count from midnight."""
    return _bars(ticks, interval_start(col("traded_at"), minutes).alias("bar_start"))


def get_first_trades(trades: DataFrame, *key: str) -> DataFrame:
    """The earliest row of each key, which must lie within one day. Ties in time go by trade id.

    As long as the other columns are numbers or times, no step sorts.
    """
    others = (min_by(name, "_place").alias(name) for name in trades.drop(*key).columns)
    return trades.withColumn("_place", intraday_sort_key()).groupBy(*key).agg(*others)


def closing_trades(ticks: DataFrame) -> DataFrame:
    """The last priced trade of each ticker and day, with `day_high` and `day_low`."""
    return (
        get_priced_trades(ticks)
        .withColumn("place", intraday_sort_key())
        .groupBy("ticker", col("traded_at").cast("date").alias("date"))
        .agg(
            *(max_by(name, "place").alias(name) for name in _TRADE_COLUMNS),
            F.max("price").alias("day_high"),
            F.min("price").alias("day_low"),
        )
        .select(*LAST_TRADES.names)
    )


def merge_closing_trades(closings: DataFrame) -> DataFrame:
    """Combine the `closing_trades` of any parts of a feed into each ticker's row of its last day.

    The greatest pair of day and price is the high of the latest day, and likewise for the low.
    Parts may therefore overlap, repeat and come in any order, and results can be combined again.
    """
    day = unix_date(col("traded_at").cast("date"))
    combined = closings.groupBy("ticker").agg(
        F.max(struct(*_TRADE_COLUMNS)).alias("last"),
        F.max(struct(day.alias("day"), "day_high"))["day_high"].alias("day_high"),
        F.min(struct((-day).alias("age"), "day_low"))["day_low"].alias("day_low"),
    )
    return combined.select("*", "last.*").select(*LAST_TRADES.names)


def _bars(ticks: DataFrame, period: Column) -> DataFrame:
    """Trades that were delivered again count once, and ties in time go by trade id.

    Copies are dropped by whole row, which spreads the busiest symbol over all tasks. Each task
    then sends on only one partial bar per symbol and period, and no step sorts.
    """
    return (
        get_priced_trades(ticks)
        .distinct()
        .withColumn("place", intraday_sort_key())
        .groupBy("ticker", period)
        .agg(
            max_by("price", "place").alias("close"),
            min_by("price", "place").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("shares").alias("volume"),
            count("*").alias("trades"),
        )
    )
