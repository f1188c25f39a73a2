"""Read WARC archives, and write web pages to them with deduplicated payloads."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract,
    sha1,
    spark_partition_id,
    substring,
    translate,
    uuid,
    when,
)
from pyspark.sql.types import StructType

from barlake.llm.frames import materialize_table, sanitize_text
from barlake.llm.warc_source import SCHEMA, WarcDataSource
from barlake.operators.joins import skew_join
from barlake.session import get_object_stores
from barlake.storage.files import qualify_path
from barlake.storage.scratch import scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base-32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per (`page_id`, `url`, `html`) row to the archives in a directory.

    The payload is the UTF-8 encoded page, or empty if `html` is null. Among duplicate payloads of
    at least `min_revisit_bytes`, the row with the smallest id becomes a response record and the
    others become revisit records. Rows that repeat that id are also responses, as are duplicates
    whose ids are all null. A null `url` is omitted, and line breaks in a URL are percent-encoded.
    `captured_at` defaults to the current time.
    """
    spark = _register_data_source(pages.sparkSession)
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    with scratch_scope():
        # Keep only duplicated payloads. The lookup is usually small, so pages are not shuffled.
        originals = materialize_table(
            originals.filter(col("copies") > 1).drop("copies"), "originals"
        )
        joined = skew_join(
            hashed_pages, originals, "sha1", "left", spread_by=["page_id", "url"]
        )
        writer = _build_records(joined, captured_at or datetime.now(UTC)).write.format(
            "warc"
        )
        writer.option("stores", _serialize_store_settings(spark)).mode("append").save(
            qualify_path(spark, path)
        )


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read one archive, or all archives under a directory, selecting `columns` (default: all).

    `where` is a predicate on the selected columns. Filters on headers are pushed down to the
    reader, which does not decompress the payloads of rejected records, or any payloads unless
    `payload` is selected. Spark decides on pushdown at planning time, so passing `where` enables
    `spark.sql.python.filterPushdown.enabled` for the session.

    The result is safe to filter, self-join and union with itself. Downstream filters are applied
    after the scan, because Spark would otherwise reuse the last pushed filter for every use of the
    same load.
    """
    schema = StructType.fromDDL(SCHEMA)
    selected_cols = list(columns or schema.names)
    reader = (
        _register_data_source(spark)
        .read.format("warc")
        .option("stores", _serialize_store_settings(spark))
    )
    reader = reader.schema(
        StructType([field for field in schema if field.name in selected_cols])
    )
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = reader.options(
        partitionBytes=partition_bytes, pushFilters=where is not None
    )
    df = reader.load(qualify_path(spark, path))
    if where is not None:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        # The second predicate is always true but nondeterministic, so it blocks further pushdown.
        df = df.filter(where).filter(spark_partition_id() >= 0)
    return df.select(*selected_cols)


def hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 to the Base32 used in WARC digests, ten hex digits to eight characters."""
    chunks = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    return translate(
        concat(*(lpad(c, 8, "0") for c in chunks)), _SPARK_DIGITS, _BASE32_DIGITS
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by `write_warc`, or null if it has none."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _register_data_source(spark: SparkSession) -> SparkSession:
    spark.dataSource.register(WarcDataSource)
    return spark


def _serialize_store_settings(spark: SparkSession) -> str:
    return json.dumps(get_object_stores(spark).settings)


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    def format_record_id(id_col: str) -> Column:
        return concat(lit("<urn:page:"), col(id_col).cast("string"), lit(">"))

    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    fallback_id = format_string("<urn:uuid:%s>", uuid())
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": coalesce(format_record_id("page_id"), fallback_id),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": col("url").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, format_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    return pages.select(
        create_map(*(lit(part) for field in fields.items() for part in field)).alias(
            "headers"
        ),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
