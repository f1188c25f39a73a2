"""Run price ingestion as a streaming job over provider replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from barlake.operators.adjust import adjust_prices
from barlake.operators.conform import date_to_string
from barlake.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    OHLCV_COLUMNS,
    REPLIES,
    REPLY_BARS,
    VALIDATED_REPLIES,
)
from barlake.sources.replies import (
    get_invalid_replies,
    get_valid_replies,
    validate_replies,
    explode_replies,
)
from barlake.storage.files import child
from barlake.storage.partitioned import read_partitioned
from barlake.streaming.landing import (
    TriggerConfig,
    read_landing_stream,
    await_streams,
    start_append_stream,
)


def stream_reply_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append adjusted bars from valid replies to a lake, and quarantine invalid replies in full.

    Each sink has its own query and checkpoint, so both get exactly-once delivery regardless of
    when the job is interrupted. Returns the current bars.
    """
    validated_df = validate_replies(
        read_landing_stream(spark, landing, REPLIES, trigger_config)
    )
    adjusted_df = adjust_prices(explode_replies(get_valid_replies(validated_df)))
    bars = date_to_string(adjusted_df).select(*REPLY_BARS.names)
    invalid_df = get_invalid_replies(validated_df)
    await_streams(
        start_append_stream(
            bars, target, child(checkpoint, "bars"), trigger_config, by="ticker"
        ),
        start_append_stream(
            invalid_df,
            quarantine,
            child(checkpoint, "faults"),
            trigger_config,
            by="reason",
        ),
    )
    return read_current_bars(spark, target)


def read_current_bars(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest reply's bar per symbol and day, breaking ties by highest `position`."""
    latest_bar = F.max(struct("reply_id", "position", *OHLCV_COLUMNS)).alias("bar")
    bars = read_partitioned(spark, target, REPLY_BARS).groupBy(*BAR_KEY).agg(latest_bar)
    return bars.select(*BAR_KEY, "bar.*").select(*BAR_COLUMNS, "reply_id")


def read_quarantined_replies(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read all quarantined replies as received, each with its rejection reason."""
    return read_partitioned(spark, quarantine, VALIDATED_REPLIES, by="reason")
