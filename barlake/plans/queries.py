"""Predefined queries that run an end-to-end job on input tables and return its output.

Each uses a new directory or database under the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from barlake import defaults
from barlake.plans import backfill, grouped_run
from barlake.plans.price_ingest import (
    ingest_bars,
    ingest_replies,
    ingest_trades,
    ingest_wide,
)
from barlake.plans.warehouse_load import DATABASE, load_warehouse
from barlake.schemas import BAR_COLUMNS
from barlake.sources.provider import RecordedProvider
from barlake.sources.tables import read_table
from barlake.storage.catalog import scratch_database
from barlake.storage.lake import read_lake
from barlake.storage.scratch import new_scratch_path


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest provider replies for all watchlist symbols and return the resulting lake."""
    target = new_scratch_path(spark, "lake")
    watchlists = read_table(spark, data_dir, "watchlists")
    ingest_replies(watchlists, read_table(spark, data_dir, "provider_replies"), target)
    return read_lake(spark, target)


def price_ingest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the wide-format downloads of the core symbols and return the resulting lake."""
    target = new_scratch_path(spark, "lake")
    ingest_wide(
        defaults.DOWNLOAD_SYMBOLS, read_table(spark, data_dir, "wide_frames"), target
    )
    return read_lake(spark, target)


def price_ingest_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest May's unadjusted history for watchlist symbols and return the resulting lake."""
    target = new_scratch_path(spark, "lake")
    watchlists = read_table(spark, data_dir, "watchlists")
    ingest_bars(
        watchlists, defaults.AS_OF, read_table(spark, data_dir, "bar_history"), target
    )
    return read_lake(spark, target)


def price_ingest_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest May's trades for watchlist symbols and return the resulting lake."""
    target = new_scratch_path(spark, "lake")
    watchlists = read_table(spark, data_dir, "watchlists")
    ingest_trades(
        watchlists, defaults.AS_OF, read_table(spark, data_dir, "ticks"), target
    )
    return read_lake(spark, target)


def grouped_price_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch May's prices in groups of six symbols and return each watchlist symbol's outcome."""
    target = new_scratch_path(spark, "lake")
    watchlists = read_table(spark, data_dir, "watchlists")
    provider = RecordedProvider(read_table(spark, data_dir, "provider_replies"))
    return grouped_run.grouped_price_run(
        spark, watchlists, provider, target, defaults.AS_OF
    )


def backfill_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the runs that landed no data and return the backfilled bars."""
    target = new_scratch_path(spark, "backfill")
    backfill.backfill_failed_runs(
        read_table(spark, data_dir, "load_runs"),
        read_table(spark, data_dir, "landed_bars"),
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "bar_history"),
        target,
    )
    return backfill.read_backfill(spark, target).select("load_id", *BAR_COLUMNS)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staff rows as a managed table and read it back by name."""
    database, location = scratch_database(spark, DATABASE)
    staff = read_table(spark, data_dir, "staff")
    return load_warehouse(spark, staff, database=database, location=location)
