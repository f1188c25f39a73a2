"""Pairwise return correlations between symbols that share a watchlist.

Pairs are generated without a self-join. Most lists are short and contain the same popular symbols,
so their pairs are deduplicated first and correlated once, in batches of lists that receive each
return series only once. Long lists are split into blocks of members. Each pair of blocks forms a
tile, a unit of work whose size is bounded regardless of list length.
"""

from typing import NamedTuple

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from barlake.analytics import tiles
from barlake.analytics.watchlists import list_members
from barlake.functions.numbers import is_finite, is_positive
from barlake.operators.graphs import connected_components
from barlake.operators.history import compute_log_returns, filter_symbols
from barlake.operators.joins import skew_join
from barlake.session import get_task_slots
from barlake.storage.scratch import new_scratch_path, materialize_with_metrics

# Pickle the module by value so executors don't need this package installed.
register_pickle_by_value(tiles)

MIN_DAYS = 20
BLOCK_SIZE = 256

# A list is short if it has at most this many members and also fits in one block.
MAX_SHORT_LIST_SIZE = 64

_TILE_KEYS = ("list_id", "low_block", "high_block")
_SERIES_PER_TASK = 20_000
_MEMBERS_PER_BATCH = 1000


class _WatchlistSplit(NamedTuple):
    """Members of short lists, tagged with their list's `batch`, and of long lists, if any."""

    short: DataFrame
    long: DataFrame | None


def watchlist_correlations(
    watchlists: DataFrame,
    history: DataFrame,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of log returns for each ticker pair that shares a list.

    A pair needs at least `min_days` common days. The correlation is null if either return series is
    constant.
    """
    split = _split_by_size(watchlists, block_size)
    series = _build_return_series(watchlists, history, min_days)
    pairs = _correlate_short_lists(split.short, series, min_days)
    if split.long is None:
        return pairs
    tile_pairs = _group_by_tile(split.long, series, block_size).applyInArrow(
        lambda tile: tiles.pair_correlations(tile, min_days),
        "ticker_a string, ticker_b string, days bigint, correlation double",
    )
    pairs = pairs.unionByName(tile_pairs.withColumn("lists", lit(1)))
    return pairs.groupBy("ticker_a", "ticker_b").agg(
        F.sum("lists").alias("lists"),
        F.max("days").alias("days"),
        F.max("correlation").alias("correlation"),
    )


def comoving_groups(
    watchlists: DataFrame,
    history: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group watchlist symbols into connected components of highly correlated pairs.

    Components can span lists and are labelled by their smallest ticker. Each tile emits at most one
    edge per member rather than every pair.
    """
    split = _split_by_size(watchlists, block_size)
    series = _build_return_series(watchlists, history, min_days)
    pairs = _correlate_short_lists(split.short, series, min_days)
    edges = pairs.filter(col("correlation") >= min_correlation).select(
        "ticker_a", "ticker_b"
    )
    if split.long is not None:
        tile_edges = _group_by_tile(split.long, series, block_size).applyInArrow(
            lambda tile: tiles.spanning_edges(tile, min_days, min_correlation),
            "ticker string, root string",
        )
        edges = edges.union(tile_edges)
    components = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = components.groupBy("group_ticker").agg(
        (count("*") + 1).alias("group_size")
    )
    priced_tickers = (
        history.filter(is_positive("adj_close")).select("ticker").distinct()
    )
    ticker_groups = (
        filter_symbols(priced_tickers, watchlists)
        .join(components, "ticker", "left")
        .withColumn("group_ticker", coalesce("group_ticker", "ticker"))
    )
    groups_with_size = skew_join(
        ticker_groups, group_sizes, "group_ticker", "left", spread_by=["ticker"]
    )
    return groups_with_size.fillna(1, ["group_size"])


def _split_by_size(watchlists: DataFrame, block_size: int) -> _WatchlistSplit:
    spark = watchlists.sparkSession
    members = list_members(watchlists).drop("slot")
    list_sizes = members.groupBy("list_id").agg(count("*").alias("size"))
    long_lists = list_sizes.filter(col("size") > min(MAX_SHORT_LIST_SIZE, block_size))
    members, metrics = materialize_with_metrics(
        skew_join(members, long_lists, "list_id", "left", spread_by=["ticker"]),
        new_scratch_path(spark, "members"),
        {"all": count("*"), "long": count("size")},
    )
    num_batches = max(
        get_task_slots(spark), (metrics["all"] - metrics["long"]) // _MEMBERS_PER_BATCH
    )
    batch_id = pmod(xxhash64("list_id"), lit(num_batches))
    is_short = col("size").isNull()
    short_members = members.filter(is_short).withColumn("batch", batch_id)
    return _WatchlistSplit(
        short_members, members.filter(~is_short) if metrics["long"] else None
    )


def _correlate_short_lists(
    members: DataFrame, series: DataFrame, min_days: int
) -> DataFrame:
    """Count each distinct pair's `lists` and correlate it in the first batch that contains it."""
    tickers = col("tickers")
    following_tickers = F.slice(tickers, col("place") + 2, array_size(tickers))
    pairs = (
        members.groupBy("batch", "list_id")
        .agg(sort_array(collect_list("ticker")).alias("tickers"))
        .select("batch", tickers, posexplode(tickers).alias("place", "ticker_a"))
        .select("batch", "ticker_a", explode(following_tickers).alias("ticker_b"))
        .groupBy("ticker_a", "ticker_b")
        .agg(count("*").alias("lists"), F.min("batch").alias("owner"))
    )
    batch_tickers = members.select("batch", "ticker").distinct()
    batch_series = skew_join(
        batch_tickers, series, "ticker", rows_per_task=_SERIES_PER_TASK
    )
    batches = pairs.groupBy("owner").cogroup(batch_series.groupBy("batch"))
    return batches.applyInArrow(
        lambda pairs_table, series_table: tiles.batch_correlations(
            pairs_table, series_table, min_days
        ),
        "ticker_a string, ticker_b string, lists bigint, days bigint, correlation double",
    )


def _group_by_tile(
    members: DataFrame, series: DataFrame, block_size: int
) -> GroupedData:
    """Group members by tile, each with its `block` and full return series."""
    members = skew_join(
        _assign_tiles(members, block_size),
        series,
        "ticker",
        spread_by=_TILE_KEYS,
        rows_per_task=_SERIES_PER_TASK,
    )
    return members.groupBy(*_TILE_KEYS)


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash each member into a block of its list and replicate it to every tile of that block."""
    num_blocks = ceil(col("size") / block_size)
    return (
        members.withColumn("block", pmod(xxhash64("ticker"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "list_id",
            "ticker",
            "block",
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
        )
    )


def _build_return_series(
    watchlists: DataFrame, history: DataFrame, min_days: int
) -> DataFrame:
    """Collect each symbol's `days` and `returns` as parallel arrays, at most one entry per day."""
    returns = compute_log_returns(history, only=watchlists).filter(
        is_finite("log_return")
    )
    entry = struct(unix_date("date").alias("days"), col("log_return").alias("returns"))
    series = returns.groupBy("ticker").agg(collect_list(entry).alias("series"))
    eligible = series.filter(array_size("series") >= min_days)
    return eligible.select("ticker", "series.days", "series.returns")
