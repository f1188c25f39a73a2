"""Moving averages, forward filling and resampling of each symbol's price series."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    date_sub,
    explode,
    floor,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    trunc,
    when,
)

from barlake.functions.days import week_start
from barlake.functions.numbers import is_positive
from barlake.operators.adjust import adjust_history
from barlake.operators.history import (
    preceding_rows_window,
    symbol_date_window,
    explode_calendar_days,
    get_trading_days,
    get_valid_prices,
)
from barlake.schemas import PRICE_COLUMNS

# Maximum ratio between weights within one block of the exponential moving average.
_WEIGHT_RANGE = 1e100


def moving_averages(
    history: DataFrame, simple: Sequence[int] = (20, 50), exponential: int = 20
) -> DataFrame:
    """Compute simple (SMA) and exponential (EMA) moving averages of the adjusted close.

    Spans are measured in valid bars. An SMA is null until its window is full. The EMA is seeded
    with the first price and covers the entire history.
    """
    bars = get_valid_prices(history).withColumn(
        "bar", row_number().over(symbol_date_window())
    )
    sma_cols = {f"sma_{span}": _simple_moving_average(span) for span in simple}
    smoothed = _with_ema(bars.withColumns(sma_cols), exponential)
    ema = col("ema").alias(f"ema_{exponential}")
    return smoothed.select("ticker", "date", "price", *sma_cols, ema)


def _simple_moving_average(span: int) -> Column:
    return when(
        col("bar") >= span,
        avg("price").over(symbol_date_window().rowsBetween(1 - span, 0)),
    )


def _with_ema(bars: DataFrame, span: int) -> DataFrame:
    """Add an `ema` column by unrolling `ema = alpha * price + decay * previous` into running sums.

    Within a block of bars, the EMA is a rescaled running sum of prices with increasing weights.
    Splitting into blocks keeps those weights within the range of a double. The contribution of
    earlier blocks is accumulated from their final values. All terms are positive, so there is no
    catastrophic cancellation.
    """
    if span < 2:
        raise ValueError("an exponential average needs a span of at least 2")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = max(1, int(math.log(_WEIGHT_RANGE) / -math.log(decay)))

    offset = (col("bar") - 1) % block_size
    weighted_bars = bars.withColumns(
        {
            "block": floor((col("bar") - 1) / block_size),
            "weight": F.pow(decay, block_size - 1 - offset),
        }
    )
    block_window = Window.partitionBy("ticker", "block").orderBy("date")
    weighted_price = (
        col("price") * when(col("bar") == 1, 1.0).otherwise(alpha) * col("weight")
    )
    running_sum = F.sum(weighted_price).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_emas = weighted_bars.withColumn("own", running_sum / col("weight"))

    block_ends = collect_list(when(offset == block_size - 1, col("own"))).over(
        preceding_rows_window()
    )
    prev_block_ema = aggregate(
        "block_ends", lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    ema = col("own") + prev_block_ema * F.pow(decay, offset + 1)
    return partial_emas.withColumn("block_ends", block_ends).withColumn("ema", ema)


def filled_closes(history: DataFrame) -> DataFrame:
    """Forward-fill prices over every trading day from each symbol's first valid bar to its last.

    Gaps use the most recent adjusted close, and `days_stale` is its age in trading days.
    """
    fill_end_date = coalesce(
        date_sub(lead("date").over(symbol_date_window()), 1), col("date")
    )
    bars = get_valid_prices(history).withColumn("until", fill_end_date)
    daily_prices = explode_calendar_days(
        bars, col("date"), col("until"), get_trading_days(history)
    )
    days_stale = (
        row_number().over(Window.partitionBy("ticker", "date").orderBy("day")) - 1
    )
    filled = daily_prices.select("ticker", "day", "price", "date", days_stale)
    return filled.toDF("ticker", "date", "price", "source_date", "days_stale")


def period_bars(history: DataFrame) -> DataFrame:
    """Resample to adjusted weekly and monthly bars, using days where all five prices are valid."""
    has_valid_prices = reduce(and_, map(is_positive, (*PRICE_COLUMNS, "adj_close")))
    period_starts = create_map(
        lit("week"), week_start(col("date")), lit("month"), trunc("date", "month")
    )
    daily_bars = adjust_history(history.filter(has_valid_prices)).select(
        "*", explode(period_starts).alias("period", "period_start")
    )
    return daily_bars.groupBy("ticker", "period", "period_start").agg(
        max_by("close", "date").alias("close"),
        min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        count("*").alias("days"),
    )
