"""Resolve chains of ticker changes to each symbol's current ticker."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    last,
    lit,
    struct,
    when,
)

from barlake.operators.graphs import resolve_chains
from barlake.operators.joins import skew_join, materialize_for_broadcast


def resolve_symbol_changes(changes: DataFrame) -> DataFrame:
    """Resolve each change to the `current_ticker` at the end of its chain, counting the `hops`.

    A change's successor is the earliest later change whose old ticker matches its new ticker.
    Same-day ties go to the highest ID. Dates strictly increase along a chain, so it terminates
    even if a ticker is reused.
    """
    edges = skew_join(
        changes,
        _find_next_changes(changes),
        ["new_ticker", "changed_on"],
        spread_by=["change_id"],
    )
    chains = resolve_chains(edges.select(col("change_id").alias("node"), "successor"))
    chain_ends = changes.select(
        col("change_id").alias("last"),
        col("new_ticker").alias("current_ticker"),
        col("changed_on").alias("last_changed_on"),
    )
    resolved = skew_join(chains, chain_ends, "last", spread_by=["node"])
    return changes.join(
        resolved.withColumnRenamed("node", "change_id"), "change_id"
    ).select(
        "change_id",
        "old_ticker",
        "changed_on",
        "current_ticker",
        "last_changed_on",
        col("hops").cast("int"),
    )


def retired_tickers(changes: DataFrame) -> DataFrame:
    """Return each retired `ticker` with its `retired_on` date and `current_ticker`.

    A ticker retired more than once maps to the symbol that used it last. Tickers reassigned on or
    after their last retirement date are active again and are excluded.
    """
    latest_change = F.max(
        struct(col("changed_on").alias("retired_on"), "change_id", "current_ticker")
    )
    retirements = (
        resolve_symbol_changes(changes)
        .groupBy(col("old_ticker").alias("ticker"))
        .agg(latest_change.alias("last"))
        .select("ticker", "last.retired_on", "last.current_ticker")
    )
    assignments = changes.groupBy("new_ticker").agg(
        F.max("changed_on").alias("taken_on")
    )
    is_reused = (col("new_ticker") == col("ticker")) & (
        col("taken_on") >= col("retired_on")
    )
    return retirements.join(assignments, is_reused, "left_anti")


def with_current_tickers(
    df: DataFrame, changes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Replace each retired `ticker` with the current one so the price job can still fetch it.

    Updated rows have `former_ticker` and `retired_on` populated. No rows are dropped.
    Changes effective after `as_of` are ignored.
    """
    if as_of:
        changes = changes.filter(col("changed_on") <= as_of)
    joined = skew_join(
        df, materialize_for_broadcast(retired_tickers(changes)), "ticker", "left"
    )
    ticker_cols = {
        "ticker": coalesce("current_ticker", "ticker"),
        "former_ticker": when(col("retired_on").isNotNull(), col("ticker")),
    }
    return joined.withColumns(ticker_cols).select(
        *df.columns, "former_ticker", "retired_on"
    )


def _find_next_changes(changes: DataFrame) -> DataFrame:
    """For each ticker and date it is assigned or retired, find the next change that retires it.

    Changes are first aggregated to one row per ticker and date, so the size of each window
    partition is bounded by the number of calendar days.
    """

    def make_event(ticker_col: str, retiring_change_id: Column) -> Column:
        return struct(
            col(ticker_col).alias("ticker"), retiring_change_id.alias("given_up_by")
        )

    assignment = make_event("new_ticker", lit(None).cast("bigint"))
    retirement = make_event("old_ticker", col("change_id"))
    daily_events = (
        changes.select("changed_on", inline(array(assignment, retirement)))
        .groupBy("ticker", "changed_on")
        .agg(F.max("given_up_by").alias("given_up_by"))
    )
    descending_window = Window.partitionBy("ticker").orderBy(desc("changed_on"))
    later_dates_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_events.select(
        col("ticker").alias("new_ticker"),
        "changed_on",
        last("given_up_by", ignorenulls=True)
        .over(later_dates_window)
        .alias("successor"),
    )
