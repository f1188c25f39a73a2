"""Compact the small files that appends create in a lake's partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from barlake.operators.joins import filter_by_keys, skew_join
from barlake.storage.files import get_mounted_path
from barlake.storage.inventory import list_lake_files, read_rows_from_files
from barlake.storage.partitioned import (
    SLICE_COLUMN,
    batched_scans,
    read_partitioned,
    replace_partitions,
)
from barlake.storage.scratch import (
    new_scratch_path,
    materialize_with_metrics,
    scratch_scope,
)

TARGET_FILE_BYTES = 256 * 2**20


def compact_small_files(
    df: DataFrame,
    path: str,
    target_bytes: int,
    min_excess_files: int,
    optional: Sequence[str] = (),
) -> int:
    """Rewrite `df`, read from a prepared lake, into fewer files and return the written row count.

    Each ticker partition needs one file per `target_bytes` of data. Only partitions that exceed
    that by at least `min_excess_files` are read and rewritten. See `replace_partitions` for
    `optional`.
    """

    def read_symbols(symbols: DataFrame) -> DataFrame:
        return filter_by_keys(df, symbols, "ticker") if min_excess_files else df

    files = list_lake_files(df.sparkSession, path)
    return _compact_partitions(
        files, read_symbols, path, target_bytes, min_excess_files, optional
    )


def compact_stored_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    target_bytes: int,
    min_excess_files: int,
) -> int:
    """Compact a prepared lake like `compact_small_files`, leaving all rows unchanged.

    On a mounted file system, tasks read through PyArrow, which opens small files much faster.
    """
    if get_mounted_path(spark, path) is None:
        df = read_partitioned(spark, path, schema)
        return compact_small_files(df, path, target_bytes, min_excess_files)
    files = list_lake_files(spark, path)

    def read_symbols(symbols: DataFrame) -> DataFrame:
        return read_rows_from_files(filter_by_keys(files, symbols, "ticker"), schema)

    return _compact_partitions(
        files, read_symbols, path, target_bytes, min_excess_files
    )


def _compact_partitions(
    files: DataFrame,
    read_symbols: Callable[[DataFrame], DataFrame],
    path: str,
    target_bytes: int,
    min_excess_files: int,
    optional: Sequence[str] = (),
) -> int:
    """Find partitions with too many `files` and rewrite them with the rows from `read_symbols`."""
    spark = files.sparkSession
    target_file_count = least(count("*"), ceil(F.sum("length") / target_bytes))
    partition_stats = files.groupBy("ticker").agg(
        target_file_count.alias("slices"),
        (count("*") - target_file_count).alias("spare"),
    )
    is_large = col("slices") > 1
    with scratch_scope(), batched_scans(spark):
        candidates, metrics = materialize_with_metrics(
            partition_stats.filter(col("spare") >= min_excess_files).drop("spare"),
            new_scratch_path(spark, "bloated"),
            {"symbols": count("*"), "large": count_if(is_large)},
        )
        if not metrics["symbols"]:
            return 0
        df, slice_id = read_symbols(candidates), lit(0)
        if metrics["large"]:
            slice_id = pmod(xxhash64(*df.columns), coalesce("slices", lit(1)))
            df = skew_join(
                df, candidates.filter(is_large), "ticker", "left", spread_by=["date"]
            )
        sliced_df = df.withColumn(SLICE_COLUMN, slice_id).drop("slices")
        return replace_partitions(sliced_df, path, optional=optional)
