"""Predefined queries that each demonstrate one operator on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlake import defaults
from barlake.operators import (
    adjust,
    conform,
    filters,
    profiles,
    reshape,
    summary,
    trades,
)
from barlake.schemas import BAR_COLUMNS, BAR_KEY
from barlake.sources.tables import read_table
from barlake.storage.scratch import new_scratch_path, materialize

SAMPLING_RATE = 0.05
SEED = 0
BUSY_TRADES = 1_000


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's full history, adjusted to the current price basis."""
    return adjust.adjust_history(read_table(spark, data_dir, "bar_history"))


def align_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the core symbols to wide format for export, with one row per date."""
    return reshape.align_symbols(
        read_table(spark, data_dir, "bar_history"), defaults.CORE_SYMBOLS
    )


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the multi-symbol downloads to one row per date and symbol."""
    wide_df = read_table(spark, data_dir, "wide_frames")
    return reshape.wide_to_long(wide_df, defaults.DOWNLOAD_SYMBOLS)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into daily bars for all symbols."""
    return trades.daily_bars(read_table(spark, data_dir, "ticks"))


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored prices to the symbols on any watchlist."""
    stored_df = read_table(spark, data_dir, "stored_prices")
    return filters.filter_by_watchlist(
        stored_df, read_table(spark, data_dir, "watchlists")
    )


def busy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate key profile of symbols with at least 1,000 trades, for skew joins."""
    return profiles.build_key_profile(
        read_table(spark, data_dir, "ticks"), "ticker", BUSY_TRADES * 10
    )


def watched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trades to the symbols on any watchlist, using a materialized key profile."""
    profile = materialize(
        busy_symbols(spark, data_dir), new_scratch_path(spark, "profile")
    )
    ticks, watchlists = (
        read_table(spark, data_dir, name) for name in ("ticks", "watchlists")
    )
    return filters.filter_by_watchlist(ticks, watchlists, profile)


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history to the trailing period of a run at the end of May."""
    return filters.trailing_period(
        read_table(spark, data_dir, "bar_history"), defaults.AS_OF
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lake's columns from the history, in schema order."""
    return conform.select_columns(
        read_table(spark, data_dir, "bar_history"), BAR_COLUMNS
    )


def date_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's date to the string format used in the lake."""
    ticks = read_table(spark, data_dir, "ticks").withColumnRenamed("traded_at", "date")
    return conform.date_to_string(ticks.select("trade_id", "ticker", "date"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored prices with all landed loads, as if they were appended to the lake."""
    tables = (
        read_table(spark, data_dir, name) for name in ("stored_prices", "landed_bars")
    )
    return conform.union_all(tables).select(*BAR_COLUMNS)


def union_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three price tables by column name, tagging each row with its `source`."""
    stored_df, landed_df, history_df = (
        read_table(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("stored_prices", "landed_bars", "bar_history")
    )
    combined_df = conform.union_all(
        [stored_df, landed_df, conform.date_to_string(history_df)]
    )
    return combined_df.select("source", *BAR_COLUMNS, "adj_close", "load_id")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the multi-symbol downloads would write, including empty bars."""
    return summary.row_count(wide_to_long(spark, data_dir))


def preview_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5 history rows, ordered by ticker and date."""
    history_df = read_table(spark, data_dir, "bar_history")
    return summary.preview(history_df.select(*BAR_COLUMNS), 5, BAR_KEY)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 staff rows, ordered by team, name and salary."""
    return summary.preview(
        read_table(spark, data_dir, "staff"), 20, ("team", "name", "salary")
    )


def hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of trades that are odd lots."""
    return summary.hit_ratio(read_table(spark, data_dir, "ticks"), trades.is_odd_lot())


def hit_ratio_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of odd-lot trades from a 5% sample."""
    ticks = read_table(spark, data_dir, "ticks")
    row_id = summary.file_row_id()
    return summary.hit_ratio_estimate(
        ticks, trades.is_odd_lot(), SAMPLING_RATE, SEED, row_id
    )
