"""Find exact duplicate texts, ignoring whitespace, and shuffle only the candidate duplicates.

Each text is hashed once. The first pass builds a Bloom filter of the digests that occur more than
once. In the second pass, rows whose digest is not in the filter are guaranteed to be unique and
skip the shuffle. The remaining rows are grouped by their full SHA-256, so false positives cost
time but do not affect the result.
"""

import hashlib
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from barlake.functions.names import named
from barlake.llm.bloom import (
    BITS_PER_HASH,
    MAX_BYTES,
    build_duplicate_filter,
    might_contain,
)
from barlake.llm.frames import (
    nest_rows,
    apply_arrow_udf,
    materialize_table,
    unnest_rows,
    sanitize_text,
)
from barlake.llm.words import WHITE_SPACE, as_bytes
from barlake.operators.joins import skew_join
from barlake.storage.scratch import new_scratch_path, scratch_scope


def mark_exact_duplicates(
    docs: DataFrame,
    max_filter_bytes: int = MAX_BYTES,
    bits_per_row: int = BITS_PER_HASH,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` (ignoring whitespace) to every row.

    Each duplicate group keeps its longest text in code points, with ties broken by the smallest
    `doc_id`, nulls last. Exactly one row per group is kept, even if rows are identical. Null, empty
    and whitespace-only texts form one group. Use `columns` to select which input columns are
    returned, for example to omit the text.

    Bloom filters use `bits_per_row` regardless of input size. If that exceeds `max_filter_bytes`,
    the digests are hash-partitioned with one filter per partition, and only one filter is held at
    a time.
    """
    spark, row_count = docs.sparkSession, docs.count()
    n_partitions = max(math.ceil(row_count * bits_per_row / (8 * max_filter_bytes)), 1)
    passthrough_cols = list(map(named, columns)) if columns else ["*"]
    hashed_docs = docs.select(
        struct(*passthrough_cols).alias("row"),
        "doc_id",
        length(sanitize_text()).alias("length"),
        apply_arrow_udf(_sha256_digests, "string", sanitize_text()).alias("digest"),
    ).withColumns(
        {"key": xxhash64("digest"), "range": pmod(F.hash("digest"), lit(n_partitions))}
    )

    output_path = new_scratch_path(spark, "exact-copies")
    with scratch_scope():
        digests_path = new_scratch_path(spark, "digests")
        hashed_docs.write.partitionBy("range").parquet(digests_path, compression="zstd")
        hashed_docs = spark.read.schema(hashed_docs.schema).parquet(digests_path)
        for partition_id in range(n_partitions):
            partition_rows = hashed_docs.filter(col("range") == partition_id)
            sizing_args = row_count // n_partitions, max_filter_bytes, bits_per_row
            duplicate_filter = build_duplicate_filter(
                partition_rows.select("key"), *sizing_args
            )
            with scratch_scope():
                marked = _mark_duplicates(partition_rows, duplicate_filter)
                marked.write.parquet(output_path, mode="append", compression="zstd")
            duplicate_filter.destroy()
    return spark.read.schema(marked.schema).parquet(output_path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with their original columns."""
    marked = mark_exact_duplicates(
        nest_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    return unnest_rows(marked.filter("kept"))


def _mark_duplicates(rows: DataFrame, duplicate_filter: Broadcast) -> DataFrame:
    def probe_filter(keys: pa.Array) -> pa.Array:
        return pa.array(might_contain(duplicate_filter.value, keys.to_numpy()))

    flagged_rows = rows.withColumn(
        "suspect", apply_arrow_udf(probe_filter, "boolean", col("key"))
    )
    unique_rows = unnest_rows(
        flagged_rows.filter(~col("suspect")),
        keep_id=col("doc_id"),
        group_size=lit(1).cast("bigint"),
        kept=lit(True),
        text_sha256=col("digest"),
    )
    return unique_rows.union(_decide_groups(flagged_rows.filter("suspect")))


def _decide_groups(suspects: DataFrame) -> DataFrame:
    # Row ids distinguish identical rows. Materialize them so they stay stable across task retries.
    suspects = materialize_table(
        suspects.withColumn("number", monotonically_increasing_id()), "suspects"
    )
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "number")
    groups = suspects.groupBy("digest").agg(
        count("*").alias("size"), F.min(sort_key).alias("best")
    )
    return unnest_rows(
        skew_join(
            suspects,
            materialize_table(groups, "copy-groups"),
            "digest",
            spread_by=["number"],
        ),
        keep_id=col("best.doc_id"),
        group_size=col("size"),
        kept=col("number") == col("best.number"),
        text_sha256=col("digest"),
    )


def _sha256_digests(texts: pa.Array) -> pa.Array:
    normalized = (text.translate(None, WHITE_SPACE) for text in as_bytes(texts))
    return pa.array(
        [hashlib.sha256(text).hexdigest() for text in normalized], pa.string()
    )
