"""Predefined corporate action queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barlake.corporate import actions, symbols
from barlake.sources.tables import read_table


def dividend_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price adjustment factor for each dividend."""
    notices = read_table(spark, data_dir, "corporate_actions")
    return actions.dividend_factors(notices, read_table(spark, data_dir, "bar_history"))


def adjustment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where the provider's adjusted closes do not match the splits and dividends."""
    notices = read_table(spark, data_dir, "corporate_actions")
    return actions.adjustment_mismatches(
        read_table(spark, data_dir, "bar_history"), notices
    )


def repair_stale_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed bars, split-adjusting those last fetched before a split."""
    return actions.repair_stale_splits(
        read_table(spark, data_dir, "landed_bars"),
        read_table(spark, data_dir, "load_runs"),
        read_table(spark, data_dir, "corporate_actions"),
    )


def resolve_symbol_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former ticker to its symbol's current ticker."""
    return symbols.resolve_symbol_changes(read_table(spark, data_dir, "symbol_changes"))


def current_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all watchlist entries, replacing retired tickers with current ones."""
    changes = read_table(spark, data_dir, "symbol_changes")
    return symbols.with_current_tickers(
        read_table(spark, data_dir, "watchlists"), changes
    )
