"""DataFrame helpers shared by the operators in this package."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from barlake.operators.joins import skew_join
from barlake.session import overridden
from barlake.storage.scratch import new_scratch_path

# Parquet options for rows with large, already compressed values.
PACKED_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}

# Shuffle files are no longer needed once a step is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SAMPLE_HASH_RANGE = 1 << 52


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8, preserving the column name."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_id_and_text(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    return docs.select(col(id_col).cast("bigint").alias(id_col), sanitize_text())


def apply_arrow_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply a function to a column, one Arrow batch at a time.

    The UDF is marked nondeterministic only to stop Spark from evaluating it twice: once for a
    filter on its result and once for the projection.
    """

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    return arrow_udf(apply, return_type).asNondeterministic()(column)


def nest_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with working columns."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unnest_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any fields with the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(c.alias(n) for n, c in columns.items())
    )


def write_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write rows to a new Parquet directory and read them back to truncate the lineage."""
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**{"compression": "zstd", **options}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_table(rows: DataFrame, label: str, **options: object) -> DataFrame:
    """Materialize an intermediate table in the shared scratch directory."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label), **options)


def materialize_with_total(
    rows: DataFrame, label: str, amount: Column | None = None, **options: object
) -> tuple[DataFrame, int]:
    """Like `materialize_table`, but also sum `amount` (or count rows if None) in the same pass."""
    observation = Observation()
    total = count("*") if amount is None else F.sum(amount.cast("bigint"))
    table = materialize_table(
        rows.observe(observation, total.alias("total")), label, **options
    )
    return table, observation.get["total"] or 0


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`, preserving the original columns."""
    excluded_ids = materialize_table(
        excluded_docs.select("doc_id").distinct(), "unwanted"
    )
    nested_docs = nest_rows(docs, doc_id=col("doc_id"), text=col("text"))
    return unnest_rows(
        skew_join(nested_docs, excluded_ids, "doc_id", "left_anti", spread_by=["text"])
    )


def uniform_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Deterministically sample up to `size` rows with distinct keys, regardless of partitioning.

    Only about twice that many pass the scan filter, so rows per task do not grow with the table.
    """
    sample_hash = pmod(xxhash64(*keys), lit(_SAMPLE_HASH_RANGE))
    distinct_count = rows.agg(approx_count_distinct(sample_hash)).first()[0]
    candidates = rows.filter(
        sample_hash < _SAMPLE_HASH_RANGE * (2 * size + 20) / max(distinct_count, 1)
    )
    return candidates.dropDuplicates(list(keys)).orderBy(sample_hash, *keys).limit(size)
