"""Backfill the daily runs that landed no data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, explode

from barlake.functions.days import date_range
from barlake.operators.adjust import adjust_history
from barlake.operators.conform import date_to_string
from barlake.operators.filters import Watchlist, filter_daily_by_watchlist
from barlake.operators.joins import skew_join
from barlake.schemas import BAR_KEY, LOADED_BARS
from barlake.storage.files import exists
from barlake.storage.partitioned import partitioned_append, read_partitioned
from barlake.storage.scratch import cached

log = logging.getLogger(__name__)


def find_failed_runs(runs: DataFrame, landed_bars: DataFrame) -> DataFrame:
    """Return the logged runs that have no landed rows."""
    return runs.join(landed_bars.select("load_id").distinct(), "load_id", "left_anti")


def backfill_failed_runs(
    runs: DataFrame,
    landed_bars: DataFrame,
    watchlist: Watchlist,
    history_df: DataFrame,
    target: str,
) -> int:
    """Append each failed run's trailing month from the full history and return the rows added.

    Rows are tagged with their run's `load_id`, and rows already in the target are skipped. The job
    is therefore idempotent, and rerunning after an interruption adds only the missing rows.
    """
    spark = runs.sparkSession
    first_day = date_add(add_months("as_of", -1), 1)
    run_days = find_failed_runs(runs, landed_bars).select(
        "load_id", explode(date_range(first_day, col("as_of"))).alias("date")
    )
    with cached(run_days):
        start, end = run_days.agg(F.min("date"), F.max("date")).first()
        if start is None:
            log.info("no run failed; %s is untouched", target)
            return 0
        adjusted_bars = adjust_history(
            history_df.filter(col("date").between(start, end))
        )
        watchlist_bars = filter_daily_by_watchlist(adjusted_bars, watchlist)
        bars = skew_join(watchlist_bars, run_days, "date", spread_by=["ticker"])
        backfill_df = date_to_string(bars).select(*LOADED_BARS.names)
        if exists(spark, target):
            backfill_df = backfill_df.join(
                read_backfill(spark, target), ["load_id", *BAR_KEY], "left_anti"
            )
        with cached(backfill_df):
            rows_written = partitioned_append(backfill_df, target)
    log.info("backfilled %d rows into %s", rows_written, target)
    return rows_written


def read_backfill(spark: SparkSession, target: str) -> DataFrame:
    """Read the backfilled rows from the target directory."""
    return read_partitioned(spark, target, LOADED_BARS)
