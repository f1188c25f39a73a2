"""Rank bars by how likely they are to be provider errors rather than real market moves.

Four anomaly signals are designed to stay near zero for real market events:

- `spike`: deviation of the adjusted close from its rolling median, net of that day's market-wide
  move. Persistent moves and splits do not count as spikes.
- `range`: spread between the bar's OHLC prices.
- `adjustment`: change in the ratio of adjusted close to close that is not explained by splits or
  dividends.
- `volume`: deviation of the volume from its rolling median.

The model estimates each signal's scale per symbol, then fits the tail of the normalized signal
across the market. It is unsupervised and uses only quantiles, so it is robust to errors in the
input. A score of s means that about one normal bar in 10^s is at least as extreme.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    percentile,
    percentile_approx,
    shiftright,
    sort_array,
    when,
)

from barlake.audit.bars import rule_violation_flags
from barlake.corporate.actions import action_timeline, with_expected_adjustment
from barlake.functions.numbers import is_positive
from barlake.operators.history import symbol_date_window
from barlake.operators.joins import skew_join
from barlake.schemas import BAR_KEY, PRICE_COLUMNS
from barlake.storage.scratch import (
    new_scratch_path,
    materialize_with_metrics,
    scratch_folder,
)

# Maps each signal to the signal whose scale normalizes it. Adjustments are usually fully explained,
# so adjustment errors use the same scale as other price errors.
_SCALE_BY_SIGNAL = {
    "spike": "spike",
    "range": "range",
    "adjustment": "spike",
    "volume": "volume",
}
_FITTED_SIGNALS = ("spike", "range", "volume")

_SCALE_QUANTILE = 0.8
_PRIOR_BARS = 10
_MIN_SCALE = 1e-4
_BUCKETS_PER_LOG_SCORE = 1000
_PERCENTILE_ACCURACY = 1000


@dataclass(frozen=True)
class TailQuantiles:
    """The 90th and 99th percentiles of a normalized signal."""

    one_in_ten: float
    one_in_hundred: float

    def surprise(self, value: Column) -> Column:
        """Return -log10 of the tail probability of `value`, assuming a power-law tail."""
        tail_start = max(self.one_in_ten, 1.0)
        log_quantile_ratio = math.log(max(self.one_in_hundred / tail_start, 1.5))
        tail_score = 1 + log(value / tail_start) / log_quantile_ratio
        return when(value > tail_start, tail_score).otherwise(value / tail_start)


def score_suspect_bars(history: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the anomaly `score`, `rank` (most suspect first) and `reason` for each distinct bar.

    Bars with missing or invalid values are known errors. They have `breaks_rule` set and the
    violated rule as their reason, and are ranked separately so they do not crowd out errors that
    only the model detects. For other bars, the reason is the highest-scoring signal. Scores are
    unbounded, and ties share a rank.
    """
    spark = history.sparkSession
    signals_dir = scratch_folder(spark, "signals")
    scale_metrics = {
        name: _quantile(F.abs(name), _SCALE_QUANTILE) for name in _FITTED_SIGNALS
    }
    signals, market_scales = materialize_with_metrics(
        compute_bar_signals(history, actions), signals_dir.path, scale_metrics
    )
    market_scales = {
        name: max(scale or 0.0, _MIN_SCALE) for name, scale in market_scales.items()
    }

    is_valid = col("broken_rule").isNull()
    tail_metrics = {
        f"{name}_{one_in}": _quantile(when(is_valid, col(name)), 1 - 1 / one_in)
        for name in _FITTED_SIGNALS
        for one_in in (10, 100)
    }
    normalized = _normalize_signals(_discount_market_moves(signals), market_scales)
    normalized, quantiles = materialize_with_metrics(
        normalized, new_scratch_path(spark, "multiples"), tail_metrics
    )
    signals_dir.remove()
    tails = {
        n: TailQuantiles(quantiles[f"{n}_10"] or 0.0, quantiles[f"{n}_100"] or 0.0)
        for n in _FITTED_SIGNALS
    }
    return _ranked(_score_signals(normalized, tails))


def compute_bar_signals(history: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each bar's raw signals in natural-log units and its first `broken_rule`, if any."""
    bars = with_expected_adjustment(action_timeline(history, actions)).filter("is_bar")
    log_prices = {
        name: when(is_positive(name), log(name))
        for name in (*PRICE_COLUMNS, "adj_close")
    }
    log_ohlc = [log_prices[name] for name in PRICE_COLUMNS]
    violations = (when(flag, rule) for rule, flag in rule_violation_flags().items())
    bars = bars.select(
        *BAR_KEY,
        log_prices["adj_close"].alias("log_price"),
        log("volume").alias("log_volume"),
        (log_prices["adj_close"] - log_prices["close"] - col("explained")).alias(
            "unexplained"
        ),
        (greatest(*log_ohlc) - least(*log_ohlc)).alias("range"),
        coalesce(*violations).alias("broken_rule"),
    )
    # Compare against two previous bars so a one-day error does not also flag the following day.
    deltas = [
        col("unexplained") - lag("unexplained", offset).over(symbol_date_window())
        for offset in (1, 2)
    ]
    window_columns = {
        "adjustment": least(*map(F.abs, deltas)),
        "near_prices": _collect_sorted_neighbourhood("log_price"),
        "near_volumes": _collect_sorted_neighbourhood("log_volume"),
    }
    return bars.withColumns(window_columns).select(
        *BAR_KEY,
        (col("log_price") - _array_median("near_prices")).alias("spike"),
        "range",
        "adjustment",
        F.abs(col("log_volume") - _array_median("near_volumes")).alias("volume"),
        "broken_rule",
    )


def _collect_sorted_neighbourhood(column: str) -> Column:
    """Collect the non-null values of a centered five-row window into a sorted array."""
    neighbours = [
        lag(column, offset).over(symbol_date_window()) for offset in (-2, -1, 1, 2)
    ]
    return sort_array(array_compact(array(col(column), *neighbours)))


def _array_median(column: str) -> Column:
    """Return the median of a sorted array column."""
    size = array_size(column)
    lower, upper = (get(column, shiftright(end, 1)) for end in (size - 1, size))
    return (lower + upper) / 2


def _discount_market_moves(signals: DataFrame) -> DataFrame:
    """Convert `spike` to a magnitude, discounting the part explained by the day's median move."""
    # The median is more reliable with more symbols. A single symbol gets zero weight.
    market_weight = 1 - 1 / greatest(count("spike"), lit(1))
    market_move = market_weight * _quantile(col("spike"), 0.5)
    # Safe to broadcast: one row per calendar day.
    daily_moves = broadcast(signals.groupBy("date").agg(market_move.alias("market")))
    residual_spike = least(F.abs("spike"), F.abs(col("spike") - col("market")))
    return (
        signals.join(daily_moves, "date")
        .withColumn("spike", residual_spike)
        .drop("market")
    )


def _quantile(values: Column, probability: float) -> Column:
    return percentile_approx(values, probability, _PERCENTILE_ACCURACY)


def _normalize_signals(
    signals: DataFrame, market_scales: dict[str, float]
) -> DataFrame:
    """Divide signals by a per-symbol scale, shrunk toward the market scale for short histories."""
    symbol_window = Window.partitionBy("ticker")

    def estimate_scale(name: str) -> Column:
        bar_count = count(name).over(symbol_window)
        symbol_scale = coalesce(
            percentile(name, _SCALE_QUANTILE).over(symbol_window), lit(0.0)
        )
        return (bar_count * symbol_scale + _PRIOR_BARS * market_scales[name]) / (
            bar_count + _PRIOR_BARS
        )

    with_scales = signals.withColumns(
        {f"usual_{name}": estimate_scale(name) for name in _FITTED_SIGNALS}
    )
    normalized = {
        name: col(name) / col(f"usual_{scale_signal}")
        for name, scale_signal in _SCALE_BY_SIGNAL.items()
    }
    return with_scales.withColumns(normalized).select(
        *BAR_KEY, "broken_rule", *_SCALE_BY_SIGNAL
    )


def _score_signals(normalized: DataFrame, tails: dict[str, TailQuantiles]) -> DataFrame:
    signal_scores = normalized.withColumns(
        {
            name: tails[scale_signal].surprise(coalesce(name, lit(0.0)))
            for name, scale_signal in _SCALE_BY_SIGNAL.items()
        }
    )
    max_score = greatest(*_SCALE_BY_SIGNAL)
    top_signals = (when(col(name) == max_score, name) for name in _SCALE_BY_SIGNAL)
    return signal_scores.select(
        *BAR_KEY,
        max_score.alias("score"),
        coalesce("broken_rule", *top_signals).alias("reason"),
        col("broken_rule").isNotNull().alias("breaks_rule"),
    )


def _ranked(scored: DataFrame) -> DataFrame:
    """Rank bars without a global sort by adding bucket offsets to the ranks within each bucket.

    Buckets are narrow ranges of the log score, so there are at most a few thousand. Tied scores
    are aggregated before ranking, so any number of ties is handled as a single row.
    """
    score_key = ["breaks_rule", "score"]
    bucket_key = ["breaks_rule", "bucket"]
    bucket = floor(log1p("score") * _BUCKETS_PER_LOG_SCORE)
    score_counts = (
        scored.groupBy(*score_key)
        .agg(count("*").alias("bars"))
        .withColumn("bucket", bucket)
    )

    def count_preceding(partition_by: list[str], order_by: str) -> Column:
        return F.sum("bars").over(
            Window.partitionBy(*partition_by).orderBy(desc(order_by))
        ) - col("bars")

    bucket_counts = score_counts.groupBy(*bucket_key).agg(F.sum("bars").alias("bars"))
    offsets = bucket_counts.select(
        *bucket_key, count_preceding(["breaks_rule"], "bucket").alias("offset")
    )
    ranks = score_counts.join(broadcast(offsets), bucket_key).select(
        *score_key,
        (col("offset") + count_preceding(bucket_key, "score") + 1).alias("rank"),
    )
    ranked = skew_join(scored, ranks, score_key, spread_by=BAR_KEY)
    return ranked.select(*BAR_KEY, "score", "rank", "reason", "breaks_rule")
