"""A streaming sink that stores each landed row exactly once, plus a snapshot of the latest bars.

    ticker=<symbol>/              all landed rows, each tagged with its batch number
    _refresh/bars/part=<month>/   snapshot: latest bar per symbol and day as of the last compaction
    _refresh/bars/part=tail/      tail: latest bars from each batch since that compaction
    _refresh/begun/               start marker: empty file named for the stream and its latest batch
    _refresh/whole/               commit marker: empty file named for the latest fully stored batch

Reading the latest bars scans only the snapshot and the tail, and merges only the months present in
the tail. Every few batches, the tail is compacted into those months. Consumers that maintain their
own copy can instead read incremental changes since the last batch they processed.

Every step is safe to interrupt and retry. The latest bar is computed as a maximum, so writing a
batch to the tail twice does not affect the result. In the ticker partitions, a retried batch
appends only the rows that earlier attempts did not write.
"""

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from barlake.operators.versions import changed_bars, newest_bars
from barlake.schemas import LANDED_BARS, LOADED_BARS
from barlake.storage.compaction import TARGET_FILE_BYTES, compact_stored_files
from barlake.storage.files import child, child_names, exists, rename, touch
from barlake.storage.partitioned import (
    REFRESH_STATE_DIR,
    IncompatibleFolderError,
    add_files,
    recover_pending_replacements,
    is_refreshed_lake,
    read_partitioned,
    replace_partitions,
)

log = logging.getLogger(__name__)

_PART = "part"
_TAIL = "tail"
_UNDATED = "undated"
_HISTORY_SCHEMA = StructType([*LANDED_BARS, StructField("batch", LongType())])
_BARS_SCHEMA = StructType([*LOADED_BARS, StructField(_PART, StringType())])


class BatchId(NamedTuple):
    """Identifies a micro-batch. A `stream` replays the same rows for the same `number`."""

    stream: str
    number: int


@dataclass(frozen=True)
class CompactionPolicy:
    """Controls how often a refreshed lake is compacted.

    The tail is merged into the snapshot every `tail_batches` batches. Each merge also compacts
    ticker partitions that have `spare_files` more files than needed at a target size of
    `file_bytes`. Lower values make reads cheaper but increase write amplification.
    """

    tail_batches: int = 8
    spare_files: int = 32
    file_bytes: int = TARGET_FILE_BYTES

    def __post_init__(self) -> None:
        if self.tail_batches < 1:
            raise ValueError("the tail holds at least the latest batch")


@dataclass(frozen=True)
class RefreshedLake:
    """A lake directory written by a single stream. Batch jobs other than compaction reject it."""

    path: str
    upkeep: CompactionPolicy = CompactionPolicy()

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return all landed rows, including duplicates from overlapping loads."""
        return read_partitioned(spark, self.path, LANDED_BARS)

    def newest(
        self, spark: SparkSession, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return the full row with the highest `load_id` for each symbol and day.

        The optional inclusive bounds `start` and `end` are compared as ISO strings. Month
        partitions outside the range are pruned.
        """
        self._refuse_other_lakes(spark)
        bars = read_partitioned(spark, self._bars, _BARS_SCHEMA, _PART)
        partition_col = col(_PART)
        date_col = col("date")
        is_tail_or_undated = col(_PART).isin(_TAIL, _UNDATED)
        if start:
            bars = bars.filter(
                is_tail_or_undated | (partition_col >= str(start)[:7])
            ).filter(date_col >= str(start))
        if end:
            bars = bars.filter(
                is_tail_or_undated | (partition_col <= str(end)[:7])
            ).filter(date_col <= str(end))
        needs_merge = col(_PART).isin(_list_pending_partitions(bars))
        return (
            bars.filter(~needs_merge)
            .drop(_PART)
            .unionByName(newest_bars(bars.filter(needs_merge)))
        )

    def last_batch(self, spark: SparkSession) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return max(map(int, child_names(spark, self._whole)), default=-1)

    def changes(self, spark: SparkSession, after: int, until: int) -> DataFrame:
        """Return the bars changed by batches in (`after`, `until`], as defined by `changed_bars`.

        Get `until` from `last_batch` and pass it as `after` on the next call to see each change
        exactly once, even if the stream stops mid-batch. With `after=-1`, every bar is reported as
        added, giving a snapshot as of `until`. Only the date range of those batches is read.
        """
        if not after <= until <= (last_committed := self.last_batch(spark)):
            raise IncompatibleFolderError(
                f"{self.path} has whole batches up to {last_committed}, not {after} to {until}"
            )
        history_df = read_partitioned(spark, self.path, _HISTORY_SCHEMA).filter(
            col("batch") <= until
        )
        is_new = col("batch") > after
        min_date, max_date = (
            history_df.filter(is_new).agg(F.min("date"), F.max("date")).first()
        )
        return changed_bars(
            history_df.filter(col("date").between(min_date, max_date)), is_new
        )

    def add(self, landed: DataFrame, batch: BatchId) -> None:
        """Write a batch of landed rows idempotently, even if an earlier attempt wrote part of it."""
        if landed.isEmpty():
            return
        spark = landed.sparkSession
        previous_number = self._begin(spark, batch)
        self._append_once(
            landed, batch.number, is_repeat=previous_number == batch.number
        )
        self._note_whole(spark, batch.number)

        changes = newest_bars(landed)
        if not exists(spark, self._bars):
            # The initial load is often a full backfill, so bypass the tail to avoid merge-on-read.
            add_files(_with_month_partition(changes), self._bars, _PART)
            return
        recover_pending_replacements(spark, self._bars, _PART)
        tail = changes.withColumn(_PART, lit(_TAIL))
        compaction_interval = self.upkeep.tail_batches
        if (
            batch.number // compaction_interval
            == min(previous_number, batch.number - 1) // compaction_interval
        ):
            add_files(tail, self._bars, _PART)
        else:
            self._fold(tail)
            self.merge_files(spark)

    def merge_files(self, spark: SparkSession) -> int:
        """Compact ticker partitions with too many files and return the number of rows written."""
        recover_pending_replacements(spark, self.path)
        thresholds = self.upkeep.file_bytes, self.upkeep.spare_files
        return compact_stored_files(spark, self.path, _HISTORY_SCHEMA, *thresholds)

    @property
    def _bars(self) -> str:
        return child(self.path, REFRESH_STATE_DIR, "bars")

    @property
    def _whole(self) -> str:
        return child(self.path, REFRESH_STATE_DIR, "whole")

    def _note_whole(self, spark: SparkSession, number: int) -> None:
        last_committed = self.last_batch(spark)
        marker_path = child(self._whole, str(number))
        if last_committed < 0:
            touch(spark, marker_path)
        elif last_committed != number:
            rename(spark, child(self._whole, str(last_committed)), marker_path)

    def _refuse_other_lakes(self, spark: SparkSession) -> None:
        names = (
            () if is_refreshed_lake(spark, self.path) else child_names(spark, self.path)
        )
        if names and REFRESH_STATE_DIR not in names:
            raise IncompatibleFolderError(
                f"{self.path} has no snapshot; land its rows into a new folder"
            )

    def _begin(self, spark: SparkSession, batch: BatchId) -> int:
        """Mark a batch as started and return the previously started batch number, or -1."""
        marker_dir = child(self.path, REFRESH_STATE_DIR, "begun")

        def get_marker_path(batch_id: BatchId) -> str:
            return child(marker_dir, f"{batch_id.stream}.{batch_id.number}")

        parsed_markers = (
            name.rpartition(".") for name in child_names(spark, marker_dir)
        )
        last_started = max(
            (BatchId(stream, int(number)) for stream, _, number in parsed_markers),
            default=None,
        )
        if last_started is None:
            self._refuse_other_lakes(spark)
            touch(spark, get_marker_path(batch))
            return -1
        if last_started.stream != batch.stream or last_started.number > batch.number:
            raise IncompatibleFolderError(
                f"{self.path} was filled under another checkpoint, or a later one"
            )
        if last_started != batch:
            rename(spark, get_marker_path(last_started), get_marker_path(batch))
        return last_started.number

    def _append_once(self, landed: DataFrame, number: int, is_repeat: bool) -> None:
        spark = landed.sparkSession
        recover_pending_replacements(spark, self.path)
        batch_df = landed.select(
            *LANDED_BARS.names, lit(number).cast("bigint").alias("batch")
        )
        if is_repeat:
            stored_df = read_partitioned(spark, self.path, _HISTORY_SCHEMA)
            batch_df = batch_df.exceptAll(stored_df.filter(col("batch") == number))
        rows_written = add_files(batch_df, self.path, "ticker")
        log.info("batch %d added %d rows to %s", number, rows_written, self.path)

    def _fold(self, new_tail: DataFrame) -> None:
        """Compact the tail into its month partitions and write a new tail in one replacement."""
        bars = read_partitioned(new_tail.sparkSession, self._bars, _BARS_SCHEMA, _PART)
        compacted_df = newest_bars(
            bars.filter(col(_PART).isin(_list_pending_partitions(bars)))
        )
        replace_partitions(
            _with_month_partition(compacted_df).unionByName(new_tail), self._bars, _PART
        )


def _with_month_partition(bars: DataFrame) -> DataFrame:
    """Add the month partition column.

    A load covers all symbols but only one month, so compaction rewrites few snapshot partitions.
    """
    month = regexp_extract("date", r"^\d{4}-(0[1-9]|1[0-2])", 0)
    return bars.withColumn(_PART, when(month != "", month).otherwise(_UNDATED))


def _list_pending_partitions(bars: DataFrame) -> list[str]:
    """List the tail partition and the months it affects, which are few enough to collect."""
    months = (
        _with_month_partition(bars.filter(col(_PART) == _TAIL)).select(_PART).distinct()
    )
    return [_TAIL, *(month for (month,) in months.collect())]
