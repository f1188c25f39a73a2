"""Append, read and replace operations for Parquet datasets with Hive-style `key=value` partitions.

Plain Parquet has no transactions, and Spark's dynamic overwrite drops a partition before moving
the new files in. A replacement therefore first writes its rows to `_staged`, next to the partitions,
and marks them ready. Until they are applied, readers use the staged rows, and the next writer
applies them before doing anything else. Finding them only requires listing that directory, so the
cost of an append does not depend on the partition count. Concurrent writers are not supported.
"""

import logging
import secrets
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import partial
from pathlib import Path

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from barlake.session import overridden, get_shuffle_partitions, get_task_slots
from barlake.storage import mounted
from barlake.storage.files import (
    NestedManagedFolder,
    ManagedFolder,
    child,
    child_names,
    exists,
    find_nonstandard_partitions,
    get_hadoop_conf,
    get_mounted_path,
    make_partition_namer,
    list_partition_names,
    hide_partitions,
    touch,
)
from barlake.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Pickle the module by value so that executors do not need this package installed.
register_pickle_by_value(mounted)

# Optional column on replacement rows. If present, each slice of a partition is written as one file.
SLICE_COLUMN = "file_slice"

# One partition column, or several in directory nesting order.
PartitionColumns = str | tuple[str, ...]

# Directory for a refreshed lake's derived state, which other writers would leave stale.
REFRESH_STATE_DIR = "_refresh"

_APPEND_STAGING_DIR = "_adding"
_REPLACE_STAGING_DIR = "_staged"
_ROWS_DIR = "rows"
_EMPTIED = "emptied"
_READY_MARKER = "ready"
_APPLIED_MARKER = "applied"
_STREAM_METADATA_DIR = "_spark_metadata"
_SUCCESS = "_SUCCESS"

# Use Hadoop's raw local file system, which does not write a checksum file for each data file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class IncompatibleFolderError(ValueError):
    """Raised when the requested operation on a directory would hide or duplicate rows."""


def get_partition_columns(by: PartitionColumns) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def rebalance_by_partition(rows: DataFrame, by: PartitionColumns) -> DataFrame:
    """Cluster rows by partition to reduce the number of output files.

    Unlike a plain repartition, a rebalance splits a partition that is too large for one task.
    """
    return rows.hint("rebalance", *get_partition_columns(by))


def parallel_writes(spark: SparkSession) -> AbstractContextManager:
    """Prevent Spark from coalescing a small write into a single task.

    A daily load is small but writes one file per symbol, so opening files dominates the run time.
    """
    return overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Run partition discovery with one task per core rather than one task per directory."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return overridden(spark, {conf_key: get_task_slots(spark)})


def batched_scans(spark: SparkSession) -> AbstractContextManager:
    """Pack hundreds of small files into each scan task by lowering Spark's 4 MB file open cost."""
    return overridden(spark, {"spark.sql.files.openCostInBytes": "512k"})


def partitioned_append(
    rows: DataFrame,
    path: str,
    by: PartitionColumns = "ticker",
    *,
    few_partitions: bool = False,
) -> int:
    """Append rows as new files, leaving existing files unchanged, and return the row count.

    Empty input writes nothing and creates no directory. `few_partitions` skips the shuffle that
    prevents each task from writing to every partition, which does not pay off for only a few.
    """
    if rows.isEmpty():
        return 0
    return append_nonempty_rows(rows, path, by, few_partitions=few_partitions)


def append_nonempty_rows(
    rows: DataFrame, path: str, by: PartitionColumns, *, few_partitions: bool = False
) -> int:
    """Append like `partitioned_append`, skipping the emptiness check for input known to have rows."""
    prepare_for_writing(rows.sparkSession, path, by)
    return add_files(rows, path, by, few_partitions=few_partitions)


def add_files(
    rows: DataFrame, path: str, by: PartitionColumns, *, few_partitions: bool = False
) -> int:
    """Run only the write step of an append. The caller must call `prepare_for_writing` first."""
    if not few_partitions and _can_use_mounted_write(rows, path, by):
        return _append_mounted_files(
            rebalance_by_partition(rows, by), path, get_partition_columns(by)
        )
    observation = Observation()
    rows = rows if few_partitions else rebalance_by_partition(rows, by)
    with parallel_writes(rows.sparkSession):
        _build_writer(rows.observe(observation, count("*").alias("rows")), by).mode(
            "append"
        ).parquet(path)
    return observation.get["rows"]


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, by: PartitionColumns = "ticker"
) -> DataFrame:
    """Read a dataset with the schema's types and column order. A missing path reads as empty.

    The explicit schema prevents a symbol such as 0050 from being inferred as a number.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    with batched_listing(spark):
        rows = restore_empty_partition_key(
            spark.read.schema(schema).parquet(path), get_partition_columns(by)[0]
        )
    for stage in _list_pending_stages(spark, path):
        staged = spark.read.schema(schema).parquet(child(stage, _ROWS_DIR))
        replaced_keys_df = staged.select(*get_partition_columns(by)).distinct()
        if exists(spark, child(stage, _EMPTIED)):
            replaced_keys_df = replaced_keys_df.union(
                spark.read.parquet(child(stage, _EMPTIED))
            )
        rows = (
            rows.join(replaced_keys_df, get_partition_columns(by), "left_anti")
            .select(*schema.names)
            .union(staged)
        )
    return rows.select(*schema.names)


def read_selected_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: PartitionColumns,
    keys: Iterable[str],
) -> DataFrame:
    """Read the top-level partitions for the given keys without listing files in any others.

    Staged rows are ignored, so this is meant for writers that have called `prepare_for_writing`.
    """
    top_level_column = get_partition_columns(by)[0]
    partition_paths = [
        child(path, name)
        for name in list_partition_names(spark, path, top_level_column, keys)
    ]
    if not partition_paths:
        return spark.createDataFrame([], schema).limit(0)
    with batched_listing(spark):
        rows = (
            spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)
        )
    return restore_empty_partition_key(rows, top_level_column).select(*schema.names)


def restore_empty_partition_key(rows: DataFrame, by: str) -> DataFrame:
    """Restore empty-string partition keys, which are read back from storage as null."""
    if rows.schema[by].dataType.typeName() != "string":
        return rows
    return rows.withColumn(by, coalesce(by, lit("")))


def replace_partitions(
    rows: DataFrame,
    path: str,
    by: PartitionColumns = "ticker",
    *,
    vacating: DataFrame | None = None,
    optional: Sequence[str] = (),
) -> int:
    """Overwrite only the partitions present in `rows` and return the number of rows written.

    `rows` may be derived from the dataset itself, provided `prepare_for_writing` was called first.
    `optional` columns are written only if they contain a non-null value.

    For a dataset with one partition column, `vacating` holds keys whose rows may all have moved to
    other partitions. Those absent from `rows` are dropped in the same step. Their directories are
    not deleted, but moved to a hidden `_retired-*` directory for manual cleanup.
    """
    spark = rows.sparkSession
    if _list_pending_stages(spark, path):
        raise RuntimeError(
            f"{path} has an unfinished replacement; prepare it before reading it"
        )
    validate_partition_names(spark, path, get_partition_columns(by)[0])
    stage = NestedManagedFolder(spark, child(path, _REPLACE_STAGING_DIR), "stage")
    try:
        metric_exprs = {
            _ROWS_DIR: count("*"),
            **{name: count(name) for name in optional},
        }
        staged, metrics = materialize_with_metrics(
            rows, child(stage.path, _ROWS_DIR), metric_exprs
        )
        if vacating is not None:
            emptied_keys_df = (
                vacating.select(by)
                .distinct()
                .join(staged.select(by).distinct(), by, "anti")
            )
            emptied_keys_df.write.parquet(child(stage.path, _EMPTIED))
    except Exception:
        stage.remove()
        raise
    if row_count := metrics[_ROWS_DIR]:
        touch(spark, child(stage.path, _READY_MARKER))
        _apply(
            staged.drop(*(name for name in optional if not metrics[name])),
            stage.path,
            path,
            by,
        )
    # Delete the ready marker first, or the next writer could apply a partially deleted stage.
    stage.remove(first=_READY_MARKER)
    return row_count


def prepare_for_writing(
    spark: SparkSession, path: str, by: PartitionColumns = "ticker"
) -> None:
    """Check that a batch job may write to the dataset, and recover any interrupted replacements."""
    check_not_stream_sink(spark, path)
    if is_refreshed_lake(spark, path):
        raise IncompatibleFolderError(
            f"{path} belongs to a stream, whose newest bars would miss the change"
        )
    recover_pending_replacements(spark, path, by)


def is_refreshed_lake(spark: SparkSession, path: str) -> bool:
    """Return whether the directory is managed by `storage.refreshed`."""
    return exists(spark, child(path, REFRESH_STATE_DIR))


def recover_pending_replacements(
    spark: SparkSession, path: str, by: PartitionColumns = "ticker"
) -> None:
    """Complete any partition replacements that were interrupted in an earlier run."""
    for stage in _list_pending_stages(spark, path):
        _apply(spark.read.parquet(child(stage, _ROWS_DIR)), stage, path, by)
        log.warning(
            "finished an interrupted replacement; %s is no longer needed", stage
        )


def check_not_stream_sink(spark: SparkSession, path: str) -> None:
    """Raise if the path is a streaming file sink, where readers only see files in the metadata log."""
    if exists(spark, child(path, _STREAM_METADATA_DIR)):
        raise IncompatibleFolderError(
            f"{path} belongs to a stream, and only the files in its log count"
        )


def validate_partition_names(
    spark: SparkSession, path: str, by: str = "ticker"
) -> None:
    """Raise if a partition directory is not named the way Spark would name it.

    Replacements and catalogs assume one directory per partition and would miss a second one.
    """
    if nonstandard_paths := find_nonstandard_partitions(spark, path, by):
        raise IncompatibleFolderError(
            f"another writer named {nonstandard_paths[0]}, so its partition may come to have two folders; "
            "copy the lake first, as unify-volume does when given a target"
        )


def _can_use_mounted_write(rows: DataFrame, path: str, by: PartitionColumns) -> bool:
    """Return whether the rows can be written with PyArrow instead of Spark's writer.

    This requires ticker partitioning, supported column types, a mounted path, and no settings that
    only Spark's writer supports.
    """
    spark = rows.sparkSession
    column_types = dict(rows.dtypes)
    return (
        get_partition_columns(by)[0] == "ticker"
        and all(
            column_types.pop(column, None) == "string"
            for column in get_partition_columns(by)
        )
        and set() < set(column_types.values()) <= mounted.SUPPORTED_TYPES
        and get_mounted_path(spark, path) is not None
        and _get_codec(spark) in mounted.SUPPORTED_CODECS
        and int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) <= 0
        and not get_hadoop_conf(spark).getValByRegex(r"^parquet\.")
    )


def _get_codec(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.parquet.compression.codec").lower()


def _append_mounted_files(rows: DataFrame, path: str, keys: list[str]) -> int:
    """Write all files to a hidden staging directory, then move them into their partitions."""
    spark = rows.sparkSession
    stage = ManagedFolder(spark, path, _APPEND_STAGING_DIR)
    staging_path = get_mounted_path(spark, stage.path)
    target_path = get_mounted_path(spark, path)
    write_fn = partial(
        mounted.write_files,
        staging_path,
        keys,
        make_partition_namer(spark),
        _get_codec(spark),
    )
    try:
        with parallel_writes(spark):
            files_df, metrics = materialize_with_metrics(
                rows.sortWithinPartitions(*keys).mapInArrow(
                    write_fn, mounted.WRITE_RESULT_SCHEMA
                ),
                child(stage.path, "files"),
                {_ROWS_DIR: F.sum("rows")},
            )
        files_df.foreachPartition(partial(mounted.move_files, target_path))
    finally:
        stage.remove()
    Path(target_path, _SUCCESS).touch()
    spark.catalog.refreshByPath(path)
    return metrics[_ROWS_DIR] or 0


def _list_pending_stages(spark: SparkSession, path: str) -> list[str]:
    stages = (
        child(path, _REPLACE_STAGING_DIR, name)
        for name in child_names(spark, child(path, _REPLACE_STAGING_DIR))
    )
    return [
        stage
        for stage in stages
        if exists(spark, child(stage, _READY_MARKER))
        and not exists(spark, child(stage, _APPLIED_MARKER))
    ]


def _apply(staged: DataFrame, stage: str, path: str, by: PartitionColumns) -> None:
    spark = staged.sparkSession
    if SLICE_COLUMN in staged.columns:
        # Coalescing by size would yield slightly more tasks than cores, leaving a few stragglers.
        staged = staged.repartition(
            get_shuffle_partitions(spark), *get_partition_columns(by), SLICE_COLUMN
        ).drop(SLICE_COLUMN)
    else:
        staged = rebalance_by_partition(staged, by)
    with parallel_writes(spark):
        writer = _build_writer(staged, by).option("partitionOverwriteMode", "dynamic")
        writer.options(**_NO_CHECKSUM_OPTIONS).mode("overwrite").parquet(path)
    if exists(spark, child(stage, _EMPTIED)):
        keys = (
            key
            for (key,) in spark.read.parquet(child(stage, _EMPTIED)).toLocalIterator()
        )
        if exists(
            spark,
            retired_path := hide_partitions(
                spark, path, get_partition_columns(by)[0], keys
            ),
        ):
            log.info(
                "set emptied partitions aside; %s is no longer needed", retired_path
            )
    touch(spark, child(stage, _APPLIED_MARKER))


def _build_writer(rows: DataFrame, by: PartitionColumns) -> DataFrameWriter:
    # With the default attempt ID, a commit would also publish a killed job's uncommitted output.
    attempt_id = 1 + secrets.randbelow(2**30)
    writer = rows.write.partitionBy(*get_partition_columns(by))
    return writer.option("mapreduce.job.application.attempt.id", attempt_id)
