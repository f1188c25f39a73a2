"""Predefined audit queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barlake import defaults
from barlake.audit import (
    bars,
    copies,
    entries,
    fields,
    loads,
    revisions,
    screening,
    trades,
)
from barlake.operators.trades import daily_bars
from barlake.schemas import BAR_KEY, TRADES
from barlake.sources.tables import read_table
from barlake.storage.scratch import new_scratch_path


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load statistics for each daily run, including runs that landed no rows."""
    runs = read_table(spark, data_dir, "load_runs")
    return loads.load_report(runs, read_table(spark, data_dir, "landed_bars"))


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load of a symbol with its previous load."""
    return loads.load_changes(read_table(spark, data_dir, "landed_bars"))


def rescaled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loads in which the provider rescaled a symbol's prices."""
    return loads.rescaled_symbols(read_table(spark, data_dir, "landed_bars"))


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify watched symbols as fresh, stale or never loaded."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return loads.watchlist_freshness(
        watchlists, read_table(spark, data_dir, "landed_bars")
    )


def watchlist_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for watchlist entries that match no known ticker."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return entries.watchlist_corrections(
        watchlists, read_table(spark, data_dir, "bar_history")
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each bar."""
    return revisions.bar_revisions(read_table(spark, data_dir, "landed_bars"))


def bars_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the bars as of noon on 15 May."""
    return revisions.bars_as_known(
        read_table(spark, data_dir, "landed_bars"), defaults.KNOWN_AT
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as clean and quarantined bars; return the latter with violation flags."""
    history = read_table(spark, data_dir, "bar_history")
    clean_path = new_scratch_path(spark, "clean")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return bars.validate_bars(history, clean_path, quarantine_path).select(
        *BAR_KEY, *bars.rule_violation_flags()
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-day spikes, up or down, of more than a factor of five in the adjusted close."""
    return bars.price_spikes(read_table(spark, data_dir, "bar_history"))


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each symbol's history as date ranges to backfill."""
    return bars.missing_bar_ranges(read_table(spark, data_dir, "bar_history"))


def screen_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as clean and quarantined trades; return the latter with rejection reasons."""
    output_paths = new_scratch_path(spark, "clean-trades"), new_scratch_path(
        spark, "quarantine"
    )
    rejected = screening.screen_trades(
        read_table(spark, data_dir, "ticks"), *output_paths
    )
    return rejected.select(*TRADES.names, "reference_price", "reason")


def screened_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from trades that pass screening, so outliers don't affect highs and lows."""
    screened = screening.screened_trades(read_table(spark, data_dir, "ticks"))
    return daily_bars(screened.filter(screened["reason"].isNull()))


def late_trade_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of trades that arrive over a minute late, by day and venue."""
    return trades.late_trade_ratio(read_table(spark, data_dir, "ticks"))


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's closes with each day's last trades in the feed."""
    ticks = read_table(spark, data_dir, "ticks")
    return trades.reconcile_ticks_with_bars(
        ticks, read_table(spark, data_dir, "bar_history")
    )


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 trade size for each symbol."""
    return trades.approx_trade_quantiles(read_table(spark, data_dir, "ticks"))


def provider_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields the provider sent each day and the number of spellings of each."""
    return fields.provider_field_drift(read_table(spark, data_dir, "provider_replies"))


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that have conflicting versions in the lake."""
    return copies.conflicting_copies(read_table(spark, data_dir, "stored_prices"))


def approx_lake_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of copies per bar in the lake, by month and overall."""
    return copies.approx_lake_redundancy(read_table(spark, data_dir, "stored_prices"))
