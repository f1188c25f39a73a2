"""List a lake's files as a DataFrame, so they can be inspected on executors instead of the driver."""

from functools import partial
from typing import NamedTuple

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, countDistinct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from barlake.operators.conform import conform_value
from barlake.schemas import REMAPPED_BARS
from barlake.session import get_object_stores, get_shuffle_partitions
from barlake.storage import parquet_files
from barlake.storage.files import exists
from barlake.storage.partitioned import batched_listing, restore_empty_partition_key

# Pickle the module by value so that executors do not need this package installed.
register_pickle_by_value(parquet_files)

# Schema of Spark's binaryFile source, which only opens files when `content` is selected.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_MIXED_VOLUME_SCHEMA = StructType(
    [*REMAPPED_BARS, StructField("floating_volume", DoubleType())]
)


class LakeState(NamedTuple):
    """Whether a lake's directory `exists`, with data file totals and a `digest` of the listing."""

    exists: bool
    symbols: int
    files: int
    size: int
    digest: int


def list_lake_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `ticker`, `path` and `length` of each data file without opening it."""
    with batched_listing(spark):
        files_df = (
            spark.read.format("binaryFile")
            .schema(f"{FILE_LISTING_SCHEMA}, ticker string")
            .load(path)
        )
    return restore_empty_partition_key(files_df, "ticker").select(
        "ticker", "path", "length"
    )


def get_lake_state(spark: SparkSession, path: str) -> LakeState:
    """Summarize a lake's current file listing, for detecting whether a job has modified it."""
    if not exists(spark, path):
        return LakeState(False, 0, 0, 0, 0)
    totals_df = list_lake_files(spark, path).agg(
        countDistinct("ticker"),
        count("*"),
        F.sum("length"),
        bit_xor(xxhash64("path", "length")),
    )
    return LakeState(True, *(total or 0 for total in totals_df.first()))


def detect_volume_types(spark: SparkSession, path: str) -> DataFrame:
    """List each file's `ticker` and `path`, flagging `floating` volumes and remapped (`refiled`) files."""
    files_df = list_lake_files(spark, path).drop("length")
    classify_fn = partial(parquet_files.classify, get_object_stores(spark))
    return files_df.mapInArrow(
        classify_fn, f"{files_df.schema.toDDL()}, floating boolean, refiled boolean"
    )


def read_rows_from_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read the listed files on executors, each with its own schema, and cast the rows to `schema`."""
    spark = files_df.sparkSession
    read_fn = partial(
        parquet_files.read_rows, to_arrow_schema(schema), get_object_stores(spark)
    )
    return files_df.repartition(get_shuffle_partitions(spark), "path").mapInArrow(
        read_fn, schema
    )


def read_bars_from_files(files_df: DataFrame) -> DataFrame:
    """Read bars from the files listed by `detect_volume_types`, regardless of their volume type."""
    bars_df = read_rows_from_files(files_df, _MIXED_VOLUME_SCHEMA)
    integer_volume = conform_value("volume", col("floating_volume"), DoubleType())
    return bars_df.withColumn("volume", coalesce("volume", integer_volume)).select(
        *REMAPPED_BARS.names
    )
