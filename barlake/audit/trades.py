"""Trade feed checks: latency, trade size quantiles and reconciliation with the provider's bars."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    make_dt_interval,
    when,
)

from barlake.functions.days import microseconds
from barlake.functions.numbers import is_finite
from barlake.operators.trades import daily_bars, get_priced_trades
from barlake.schemas import BAR_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error below 0.07% with 99% confidence.
_SKETCH_SIZE = 4096


def late_trade_ratio(ticks: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Return the count and ratio of late-arriving trades and the maximum delay by day and venue."""
    trades = ticks.select("trade_id", "venue", "traded_at", "received_at").distinct()
    trade_date = col("traded_at").cast("date")
    delay = col("received_at") - col("traded_at")
    late_count = count_if(delay > make_dt_interval(secs=lit(late_after_seconds)))
    return trades.groupBy(trade_date.alias("date"), "venue").agg(
        count("*").alias("trades"),
        late_count.alias("late"),
        (late_count / count("*")).alias("ratio"),
        count_if(col("received_at").cast("date") > trade_date).alias("next_day"),
        microseconds(F.max(delay)).alias("max_delay_us"),
    )


def reconcile_ticks_with_bars(
    ticks: DataFrame, history: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each day's last trade with the provider's close, on the days that the feed covers."""
    tick_closes = daily_bars(ticks).select(
        *BAR_KEY, col("close").alias("tick_close"), "trades"
    )
    # Small enough to broadcast: one row per calendar day, regardless of the number of trades.
    trade_date = col("traded_at").cast("date").alias("date")
    feed_days = get_priced_trades(ticks).select(trade_date).distinct()
    provider_closes = (
        history.filter(is_finite("close"))
        .join(broadcast(feed_days), "date", "left_semi")
        .groupBy(*BAR_KEY)
        .agg(F.max("close").alias("bar_close"))
    )
    tick_close = col("tick_close")
    bar_close = col("bar_close")
    status = (
        when(bar_close.isNull(), "no_bar")
        .when(tick_close.isNull(), "no_ticks")
        .when(F.abs(tick_close - bar_close) > tolerance * F.abs(bar_close), "differs")
        .otherwise("agrees")
    )
    trade_count = coalesce("trades", lit(0)).alias("trades")
    joined = tick_closes.join(provider_closes, list(BAR_KEY), "full")
    return joined.select(
        *BAR_KEY, tick_close, bar_close, trade_count, status.alias("status")
    )


def approx_trade_quantiles(
    ticks: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return the trade count and approximate trade size quantiles for each symbol.

    Each task shuffles one small sketch per symbol. The sketch stores bigints, so every estimate is
    an observed trade size.
    """
    sketches = (
        ticks.filter(col("shares") > 0)
        .groupBy("ticker")
        .agg(
            count("*").alias("trades"),
            kll_sketch_agg_bigint("shares", _SKETCH_SIZE).alias("sizes"),
        )
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sizes", lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return sketches.select("ticker", "trades", *estimates)
