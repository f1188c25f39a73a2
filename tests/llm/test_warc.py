import base64
import gzip
import hashlib
import json
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyarrow import fs
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit

from barlake.llm.warc import parse_page_id, read_warc, write_warc
from barlake.llm.warc_format import compress_record
from barlake.llm.warc_source import WarcDataSource
from barlake.session import overridden
from tests.compare import assert_rows
from tests.llm.corpus import make_text

# Synthetic page content that looks like the start of a WARC record.
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(page: str | None) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1((page or "").encode()).digest()).decode()
    )


def make_warc_record(record_type: str, uri: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n {uri}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_deduplicates_payloads(spark, folder, no_broadcasts):
    html = make_text(1, 200_000)
    pages = [
        (2, "a", EMBEDDED_WARC_HEADER),
        (-1, "b\r\nX: y", EMBEDDED_WARC_HEADER),
        (None, None, EMBEDDED_WARC_HEADER),
    ]
    pages += [
        (3, "c", None),
        (4, "d", ""),
        (5, "e", html),
        (5, "e", html),
        (6, "f", html),
    ]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    write_warc(df.withColumn("payload", lit(0)), folder("a b"), min_revisit_bytes=1)

    ids = parse_page_id(col("record_id")), parse_page_id(col("refers_to"))
    columns = (
        "target_uri",
        "record_type",
        "payload_digest",
        col("payload").cast("string"),
    )
    assert_rows(
        read_warc(spark, folder("a b")).select(*ids, *columns),
        [
            (
                -1,
                None,
                "b%0D%0AX: y",
                "response",
                digest(EMBEDDED_WARC_HEADER),
                EMBEDDED_WARC_HEADER,
            ),
            (2, -1, "a", "revisit", digest(EMBEDDED_WARC_HEADER), ""),
            (None, -1, None, "revisit", digest(EMBEDDED_WARC_HEADER), ""),
            (3, None, "c", "response", digest(""), ""),
            (4, None, "d", "response", digest(""), ""),
            *[(5, None, "e", "response", digest(html), html)] * 2,
            (6, 5, "f", "revisit", digest(html), ""),
        ],
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(folder("a b")).iterdir()
    )
    assert content.count(b"WARC-Record-ID") == len(pages) and content.endswith(
        b"\r\n\r\n"
    )


def test_reads_third_party_archives_with_filter_pushdown(spark, tmp_path):
    records = [
        make_warc_record("request", "http://a/", b"one"),
        make_warc_record("resource", "x:b", b"two"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "unfinished.warc.gz.open").write_bytes(b"half a file")

    columns = ["record_type", "target_uri", "refers_to", "payload"]
    warc_df = read_warc(spark, str(tmp_path), columns)
    predicate = "record_type IN ('resource', 'x') AND target_uri NOT LIKE 'http%'"
    for apply_filter in (
        warc_df.where,
        partial(read_warc, spark, str(tmp_path), columns),
    ):
        assert_rows(apply_filter(predicate), [("resource", "x:b", None, b"two")] * 3)
        assert apply_filter("refers_to != 'x'").count() == 0
    assert warc_df.count() == 6


def test_pruned_or_filtered_payloads_are_not_decompressed(spark, tmp_path):
    # Corrupt the payload so that the read fails if it is decompressed.
    payload = make_text(2, 200_000).encode()
    corrupt_record = bytearray(compress_record({"WARC-Type": "resource"}, payload, 1))
    corrupt_record[-2000:] = bytes(2000)
    valid_record = compress_record({"WARC-Type": "metadata"}, b"fine", 1)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)

    assert_rows(
        read_warc(spark, str(tmp_path), ["record_type"]), [("resource",), ("metadata",)]
    )
    metadata = read_warc(spark, str(tmp_path), where="record_type = 'metadata'")
    assert_rows(metadata.select("payload"), [(b"fine",)])
    with pytest.raises(Exception, match=r"a\.warc\.gz"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("where", [None, "target_uri != 'left out'"])
def test_read_supports_self_union_and_self_join(spark, folder, where):
    pages = [(1, "a", "same"), (2, "b", "same"), (3, "c", "other")]
    write_warc(
        spark.createDataFrame(pages, "page_id int, url string, html string"),
        folder("a"),
    )
    warc_df = read_warc(spark, folder("a"), where=where)
    responses, revisits = (
        warc_df.filter(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    assert_rows(responses.union(revisits).select("target_uri"), ["a", "b", "c"])
    originals = responses.select(col("record_id").alias("refers_to"), "payload")
    resolved = revisits.drop("payload").join(originals, "refers_to")
    assert_rows(resolved.select("target_uri", "payload"), [("b", b"same")])


def test_long_header_is_not_truncated(spark, tmp_path):
    url = "http://a/" + "x:" * 2**20
    (tmp_path / "a.warc.gz").write_bytes(
        compress_record({"WARC-Target-URI": url}, b"", 1)
    )
    (record,) = read_warc(spark, str(tmp_path), ["headers"]).collect()
    assert record.headers == {"warc-target-uri": url, "content-length": "0"}


def test_session_s3_endpoint_propagates_to_reader_and_writer(spark, tmp_path):
    # Dummy endpoint; no connection is made.
    with overridden(spark, {"fs.s3a.endpoint": "http://s3.example:9000"}):
        with patch.object(DataFrameReader, "option", autospec=True) as mock_option:
            mock_option.side_effect = lambda reader, *_: reader
            schema = read_warc(spark, str(tmp_path)).schema
    stores_json = dict(call.args[1:] for call in mock_option.call_args_list)["stores"]
    assert json.loads(stores_json)["fs.s3a.endpoint"] == "http://s3.example:9000"

    source = WarcDataSource({"path": "s3a://crawl/may", "stores": stores_json})
    local_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with patch.object(fs, "S3FileSystem", return_value=local_fs) as mock_s3:
        source.writer(schema, overwrite=False).commit([])
        source.reader(schema).partitions()
    assert (tmp_path / "crawl" / "may").is_dir()
    endpoints = [call.kwargs["endpoint_override"] for call in mock_s3.mock_calls]
    assert endpoints == ["s3.example:9000"] * 2
