"""Date-aligned bars and equal-weight returns for each watchlist.

A popular symbol appears in a large share of lists, and one list may contain most of the market, so
joins on either `ticker` or `list_id` need skew handling.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    getbit,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    try_element_at,
)

from barlake.functions.numbers import nan_to_null
from barlake.operators.filters import trailing_period
from barlake.operators.history import compute_price_growth
from barlake.operators.joins import is_broadcastable, skew_join
from barlake.schemas import OHLCV_COLUMNS, PRICE_COLUMNS
from barlake.session import get_shuffle_partitions

# Members per task for joins where each member fans out to a month, or years, of rows.
_MONTH_MEMBER_LIMIT = 50_000
_HISTORY_MEMBER_LIMIT = 2_000


def list_members(watchlists: DataFrame) -> DataFrame:
    """Deduplicate each list's non-null tickers, keeping the lowest `slot` for each."""
    valid_entries = watchlists.filter(col("ticker").isNotNull())
    return valid_entries.groupBy("list_id", "ticker").agg(F.min("slot").alias("slot"))


def align_watchlists(
    watchlists: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Align each list's trailing month of bars to the union of its members' dates.

    Missing bars are null and flagged as `padded`. Each symbol's month is packed into one row: a map
    of at most 31 bars and a bitmask of their dates. The joins shuffle only one row per member, and
    these are exploded into bars in the final step.
    """
    days_ago = datediff(lit(as_of), "date")
    bar = struct(
        *(nan_to_null(price_col).alias(price_col) for price_col in PRICE_COLUMNS),
        "volume",
    )
    packed_bars = (
        trailing_period(history, as_of)
        .select("ticker", days_ago.alias("age"), *OHLCV_COLUMNS)
        .distinct()
        .groupBy("ticker")
        .agg(
            map_from_entries(collect_list(struct("age", bar))).alias("bars"),
            bit_or(expr("shiftleft(1L, age)")).alias("own_days"),
        )
    )
    members = skew_join(
        list_members(watchlists), packed_bars, "ticker", spread_by=["list_id"]
    )
    list_day_masks = members.groupBy("list_id").agg(bit_or("own_days").alias("days"))
    aligned = skew_join(
        members,
        list_day_masks,
        "list_id",
        spread_by=["ticker"],
        rows_per_task=_MONTH_MEMBER_LIMIT,
    )
    day_offsets = F.filter(
        sequence(lit(0), lit(30)), lambda offset: getbit("days", offset) == 1
    )
    matched_bar = try_element_at("bars", col("age"))
    exploded = aligned.withColumn("age", explode(day_offsets)).withColumn(
        "bar", matched_bar
    )
    return exploded.select(
        "list_id",
        "slot",
        date_sub(lit(as_of), "age").alias("date"),
        "ticker",
        "bar.*",
        col("bar").isNull().alias("padded"),
    )


def watchlist_returns(
    watchlists: DataFrame, history: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a daily-rebalanced, equal-weight index for each list, starting at `base_level`.

    Members with no price on a day are excluded from that day's mean. When the lists are small
    enough to broadcast, returns are partitioned by date and averaged without another shuffle.
    """
    members = list_members(watchlists).drop("slot")
    growth = (
        compute_price_growth(history, only=watchlists)
        .filter(col("growth").isNotNull())
        .select("ticker", "date", "growth")
    )
    if is_broadcastable(members):
        # Set the partition count explicitly: each row needs far more compute than its size suggests.
        growth_by_date = growth.repartition(
            get_shuffle_partitions(history.sparkSession), "date"
        )
        member_growth = growth_by_date.join(broadcast(members), "ticker")
    else:
        member_growth = skew_join(
            members,
            growth,
            "ticker",
            spread_by=["list_id"],
            rows_per_task=_HISTORY_MEMBER_LIMIT,
        )
    daily_growth = member_growth.groupBy("list_id", "date").agg(
        count("*").alias("members"), avg("growth").alias("day_growth")
    )
    cumulative_window = (
        Window.partitionBy("list_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_growth.withColumn(
        "index_level", base_level * product("day_growth").over(cumulative_window)
    )
