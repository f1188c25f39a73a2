"""Predefined queries that run a streaming job on an input table's files and return its output.

Each query uses new directories under the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.tables import read_table, get_landing_path
from barlake.storage.scratch import new_scratch_path
from barlake.streaming import alerts, refresh, replies, trades


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed loads into one row per bar. Empty bars never overwrite known prices."""
    landing = get_landing_path(data_dir, "landed_bars")
    return refresh.stream_price_upsert(
        spark, landing, *_new_scratch_paths(spark, "prices", "checkpoint")
    )


def stream_reply_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current adjusted bars from valid replies, and quarantine invalid replies."""
    landing = get_landing_path(data_dir, "provider_replies")
    paths = _new_scratch_paths(spark, "lake", "quarantine", "checkpoint")
    return replies.stream_reply_ingest(spark, landing, *paths)


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full trade feed into five-minute bars."""
    landing = get_landing_path(data_dir, "ticks")
    return trades.stream_intraday_bars(
        spark, landing, *_new_scratch_paths(spark, "bars", "checkpoint")
    )


def stream_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last trade in the feed, with that day's price range."""
    landing = get_landing_path(data_dir, "ticks")
    return trades.stream_last_trade(
        spark, landing, *_new_scratch_paths(spark, "last-trades", "checkpoint")
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first trades more than 5% from the previous close, per watchlist."""
    return alerts.stream_price_alerts(
        spark,
        get_landing_path(data_dir, "ticks"),
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "bar_history"),
        read_table(spark, data_dir, "corporate_actions"),
        *_new_scratch_paths(spark, "alerts", "checkpoint"),
    )


def _new_scratch_paths(spark: SparkSession, *labels: str) -> list[str]:
    return [new_scratch_path(spark, label) for label in labels]
