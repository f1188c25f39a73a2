"""Returns, risk metrics and top movers, computed from adjusted closes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    when,
)

from barlake.operators.history import compute_price_growth, cumulative_window

TRADING_DAYS_PER_YEAR = 252


def daily_returns(history: DataFrame) -> DataFrame:
    """Compute simple and log returns since each symbol's previous valid bar, even across gaps."""
    return_cols = {"simple_return": col("growth") - 1, "log_return": log("growth")}
    return compute_price_growth(history).withColumns(return_cols).drop("growth")


def symbol_risk(history: DataFrame) -> DataFrame:
    """Compute total return, annualized volatility and maximum drawdown for each symbol."""
    drawdown = 1 - col("price") / F.max("price").over(cumulative_window())
    bars = compute_price_growth(history).withColumn("drawdown", drawdown)
    trough = F.min(struct((-col("drawdown")).alias("rise"), "date"))
    return bars.groupBy("ticker").agg(
        count("*").alias("bars"),
        (max_by("price", "date") / min_by("price", "date") - 1).alias("total_return"),
        (stddev_samp(log("growth")) * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            "volatility"
        ),
        F.max("drawdown").alias("max_drawdown"),
        when(F.max("drawdown") > 0, trough["date"]).alias("trough_date"),
    )


def top_movers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` gainers and losers, breaking ties by ascending ticker.

    Filtering on the rank lets each task shuffle only its local top rows per date and side.
    """
    day_return = col("day_return")
    movers = (
        compute_price_growth(history)
        .withColumn("day_return", col("growth") - 1)
        .filter(day_return != 0)
    )
    movers_with_side = movers.withColumn(
        "side", when(day_return > 0, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(day_return).desc(), "ticker"
    )
    ranked = movers_with_side.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return ranked.select("date", "side", "place", "ticker", "day_return")
