"""Maintenance operations that rewrite a lake in place. Each is safe to interrupt and rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, nullif

from barlake.operators.adjust import adjust_history
from barlake.operators.conform import date_to_string
from barlake.operators.filters import filter_daily_by_watchlist
from barlake.operators.joins import filter_by_keys
from barlake.schemas import ORIGINAL_TICKER
from barlake.storage.compaction import TARGET_FILE_BYTES, compact_small_files
from barlake.storage.files import exists
from barlake.storage.inventory import read_bars_from_files, detect_volume_types
from barlake.storage.lake import read_lake
from barlake.storage.partitioned import (
    IncompatibleFolderError,
    is_refreshed_lake,
    partitioned_append,
    prepare_for_writing,
    replace_partitions,
)
from barlake.storage.refiling import read_remapped_lake
from barlake.storage.refreshed import RefreshedLake, CompactionPolicy
from barlake.storage.scratch import (
    new_scratch_path,
    materialize_with_metrics,
    scratch_scope,
)


def compact_lake(
    spark: SparkSession,
    path: str,
    file_bytes: int = TARGET_FILE_BYTES,
    spare_files: int = 0,
) -> int:
    """Drop exact duplicates, compact each symbol's small files and return the number of rows written.

    Conflicting versions of a bar are all kept, since there is no way to tell which is newer, and
    remapped bars keep their original ticker. A large symbol is written by several tasks, one per
    `file_bytes` of input, but its file count never increases. With `spare_files`, only symbols with
    that many excess files are read.

    In a lake populated by `daily_refresh`, no rows are dropped. Its stream must not be running.
    """
    if not exists(spark, path):
        return 0
    if is_refreshed_lake(spark, path):
        policy = CompactionPolicy(spare_files=spare_files, file_bytes=file_bytes)
        return RefreshedLake(path, policy).merge_files(spark)
    prepare_for_writing(spark, path)
    original_ticker = nullif(col(ORIGINAL_TICKER), col("ticker"))
    distinct_df = (
        read_remapped_lake(spark, path)
        .withColumn(ORIGINAL_TICKER, original_ticker)
        .distinct()
    )
    return compact_small_files(
        distinct_df, path, file_bytes, spare_files, optional=[ORIGINAL_TICKER]
    )


def reload_split_symbols(
    spark: SparkSession,
    path: str,
    actions_df: DataFrame,
    history_df: DataFrame,
    start: date,
    end: date,
) -> int:
    """Replace the stored bars of symbols that split between `start` and `end` with their full history.

    A daily load only readjusts the trailing month, which leaves older bars on the pre-split scale.
    Symbols that are not stored or have no history are skipped. Returns the number of rows written.
    """
    prepare_for_writing(spark, path)
    splits_df = actions_df.filter(
        (col("kind") == "split") & col("ex_date").between(start, end)
    )
    stale_symbols_df = filter_daily_by_watchlist(
        read_lake(spark, path).select("ticker").distinct(), splits_df
    )
    adjusted_df = filter_daily_by_watchlist(
        adjust_history(history_df), stale_symbols_df
    )
    return replace_partitions(date_to_string(adjusted_df), path)


def unify_volume_type(spark: SparkSession, path: str, target: str | None = None) -> int:
    """Convert volume to a nullable bigint in all lake files and return the number of rows written.

    A writer that infers types stores volume as a double with NaN whenever a run has missing values,
    after which no single schema can read the lake. Only symbols with such a file are rewritten. If
    `target` names a new directory, the whole lake is copied there instead and the source is unchanged.

    Executors classify files from their footers alone, and no file names are collected into the
    driver's Python process.
    """
    if target and exists(spark, target):
        raise IncompatibleFolderError(f"{target} exists already")
    if not exists(spark, path):
        return 0
    prepare_for_writing(spark, path)
    with scratch_scope():
        metric_exprs = {flag: count_if(flag) for flag in ("floating", "refiled")}
        listing_path = new_scratch_path(spark, "files")
        files_df, metrics = materialize_with_metrics(
            detect_volume_types(spark, path), listing_path, metric_exprs
        )
        if target:
            unused_columns = [] if metrics["refiled"] else [ORIGINAL_TICKER]
            return partitioned_append(
                read_bars_from_files(files_df).drop(*unused_columns), target
            )
        if not metrics["floating"]:
            return 0
        affected_files_df = filter_by_keys(
            files_df, files_df.filter("floating"), "ticker"
        )
        return replace_partitions(
            read_bars_from_files(affected_files_df), path, optional=[ORIGINAL_TICKER]
        )
