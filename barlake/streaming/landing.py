"""Read a landing directory as a stream and run the streaming queries that write it out."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barlake.storage.files import child, read_text_file
from barlake.storage.partitioned import rebalance_by_partition, parallel_writes
from barlake.storage.refreshed import BatchId
from barlake.storage.scratch import scratch_scope

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all available files in one batch and stops.

    With `every` set to an interval such as "1 minute", it polls for new files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


def read_landing_stream(
    spark: SparkSession, landing: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from the landing directory, processing each file once."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(landing)


def start_append_stream(
    df: DataFrame, target: str, checkpoint: str, trigger_config: TriggerConfig, by: str
) -> StreamingQuery:
    """Append a stream to a partitioned directory with exactly-once semantics.

    The file sink maintains a commit log, and readers see only committed files.
    """
    writer = (
        rebalance_by_partition(df, by).writeStream.format("parquet").partitionBy(by)
    )
    with parallel_writes(df.sparkSession):
        return _start(writer.option("path", target), checkpoint, trigger_config)


def start_merge_stream(
    df: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call `merge_batch` on each micro-batch of changes. Interrupted batches are replayed."""
    return start_foreach_batch(
        df, lambda batch_df, _: merge_batch(batch_df), checkpoint, trigger_config
    )


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its ID, then delete its scratch directories."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope():
            write_batch(
                batch_df,
                BatchId(
                    _read_stream_id(batch_df.sparkSession, checkpoint), batch_number
                ),
            )

    return _start(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        trigger_config,
    )


def await_streams(*streams: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(streams)
        while running:
            running = [stream for stream in running if not stream.awaitTermination(1)]
    finally:
        for stream in streams:
            stream.stop()


def _read_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Read the streaming query ID, which is stable across restarts and unique to the checkpoint."""
    return json.loads(read_text_file(spark, child(checkpoint, "metadata")))["id"]


def _start(
    writer: DataStreamWriter, checkpoint: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )
