"""Predefined queries on provider replies, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barlake import defaults
from barlake.schemas import REPLY_ERRORS
from barlake.sources import provider, replies
from barlake.sources.tables import read_table
from barlake.storage.scratch import new_scratch_path


def fetch_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month of bars, or an error, for each watchlist symbol using recorded replies."""
    recorded_provider = provider.RecordedProvider(
        read_table(spark, data_dir, "provider_replies")
    )
    watchlists = read_table(spark, data_dir, "watchlists")
    return provider.fetch_bars(
        watchlists, recorded_provider, defaults.MONTH_START, defaults.AS_OF
    )


def isolate_bad_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid replies and return them with their rejection reasons."""
    raw_df = read_table(spark, data_dir, "provider_replies")
    _, quarantined_df = replies.isolate_bad_symbols(
        raw_df, new_scratch_path(spark, "quarantine")
    )
    return quarantined_df.select(*REPLY_ERRORS.names, "recovered")
