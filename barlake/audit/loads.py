"""Summarize each daily load and compare it with the previous one.

Windows are partitioned by bar or by symbol and applied after deduplication, so each window
partition holds at most one row per run of the daily job.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    lag,
    lead,
    lit,
    median,
    when,
)

from barlake.functions.bars import bar_values, is_empty_bar
from barlake.functions.numbers import is_finite, is_positive
from barlake.schemas import BAR_KEY, LOADED_BARS


def load_report(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Return load statistics for each run, with zero counts for runs that landed no rows."""
    bar_stats = landed.groupBy("load_id", *BAR_KEY).agg(
        count("*").alias("row_count"),
        F.max(is_empty_bar()).alias("empty"),
        F.max("landed_at").alias("last_landed_at"),
    )
    symbol_stats = bar_stats.groupBy("load_id", "ticker").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("bars"),
        count_if("empty").alias("empty_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    load_stats = symbol_stats.groupBy("load_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("bars").alias("bars"),
        count("*").alias("symbols"),
        F.sum("empty_bars").alias("empty_bars"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    report = runs.select("load_id", "as_of").join(load_stats, "load_id", "full")
    return report.fillna(0, ["row_count", "bars", "symbols", "empty_bars"])


def load_changes(landed: DataFrame) -> DataFrame:
    """Count the added, changed, unchanged and withdrawn bars per symbol and load.

    Each load is compared with the symbol's previous one. A missing bar counts as withdrawn only if
    it is dated on or after the load's first date; older bars just aged out of the trailing month.
    """
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("load_id")
    bars = (
        landed.select(*LOADED_BARS.names)
        .distinct()
        .select(
            *BAR_KEY,
            "load_id",
            lag("load_id").over(bar_window).alias("seen_before_in"),
            lead("load_id").over(bar_window).alias("seen_again_in"),
            lag(bar_values()).over(bar_window).eqNullSafe(bar_values()).alias("same"),
        )
    )
    symbol_window = Window.partitionBy("ticker").orderBy("load_id")
    loads = (
        landed.groupBy("ticker", "load_id")
        .agg(F.min("date").alias("first_date"))
        .select(
            "ticker",
            "load_id",
            lag("load_id").over(symbol_window).alias("previous_load_id"),
            lead("load_id").over(symbol_window).alias("next_load_id"),
            lead("first_date").over(symbol_window).alias("next_first_date"),
        )
    )
    in_previous_load = coalesce(
        col("seen_before_in") == col("previous_load_id"), lit(False)
    )
    in_next_load = col("seen_again_in").eqNullSafe(col("next_load_id"))
    changes = (
        bars.join(loads, ["ticker", "load_id"])
        .groupBy("ticker", "load_id", "previous_load_id")
        .agg(
            count_if(~in_previous_load).alias("added"),
            count_if(in_previous_load & ~col("same")).alias("changed"),
            count_if(in_previous_load & col("same")).alias("unchanged"),
            count_if(~in_next_load & (col("date") >= col("next_first_date"))).alias(
                "withdrawn_next"
            ),
        )
    )
    withdrawn_count = lag("withdrawn_next", default=0).over(symbol_window)
    return changes.withColumn("withdrawn", withdrawn_count).drop("withdrawn_next")


def rescaled_symbols(
    landed: DataFrame,
    min_days: int = 3,
    lower_bound: float = 0.999,
    upper_bound: float = 1.001,
) -> DataFrame:
    """Find the loads in which the provider re-adjusted a symbol, with the adjustment `factor`.

    The factor is the median ratio of a load's closes to those of the symbol's previous load, so it
    is robust to a few corrected bars. Each median covers only the days of one load.
    """
    closes = (
        landed.filter(is_positive("close"))
        .select(*BAR_KEY, "load_id", "close")
        .distinct()
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("load_id")
    ratios = closes.select(
        "ticker",
        "load_id",
        lag("load_id").over(bar_window).alias("previous_load_id"),
        (col("close") / lag("close").over(bar_window)).alias("ratio"),
    )
    join_keys = ["ticker", "load_id", "previous_load_id"]
    factors = (
        ratios.filter(col("previous_load_id").isNotNull())
        .groupBy(*join_keys)
        .agg(count("*").alias("shared_days"), median("ratio").alias("factor"))
        .filter(
            (col("shared_days") >= min_days)
            & ~col("factor").between(lower_bound, upper_bound)
        )
    )
    previous_load_id = lag("load_id").over(
        Window.partitionBy("ticker").orderBy("load_id")
    )
    loads = landed.select("ticker", "load_id").distinct()
    return factors.join(
        loads.withColumn("previous_load_id", previous_load_id), join_keys, "left_semi"
    )


def watchlist_freshness(watchlists: DataFrame, landed: DataFrame) -> DataFrame:
    """Classify each watched ticker's prices as `fresh`, `stale` or `never` loaded."""
    watched_tickers = (
        watchlists.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(countDistinct("list_id").alias("lists"))
    )
    priced_bars = landed.filter(is_finite("close"))
    latest_by_ticker = priced_bars.groupBy("ticker").agg(
        F.max("date").alias("last_date"), F.max("load_id").alias("last_load_id")
    )
    latest_date = priced_bars.agg(F.max("date")).scalar()
    status = (
        when(col("last_date").isNull(), "never")
        .when(col("last_date") == latest_date, "fresh")
        .otherwise("stale")
    )
    return watched_tickers.join(latest_by_ticker, "ticker", "left").withColumn(
        "status", status
    )
