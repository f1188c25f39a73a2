"""The `warc` data source for reading and writing web archives.

The reader plans one partition per group of files. With the `pushFilters` option, filters on the
record type and other header columns are evaluated before the block is read. A payload is
decompressed only if its record passes the filters and the schema includes `payload`.

Files are opened through PyArrow, so a path must be local to all executors or use a filesystem that
PyArrow supports, such as s3a://, gs:// or hdfs://.
"""

import io
import json
import operator
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.llm.warc_format import Record, WarcError, compress_record, iter_records
from barlake.storage.stores import ObjectStores

# Maps each header column to its WARC header field.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = (
    f"file string, {' string, '.join(HEADER_COLUMNS)} string, content_length bigint, "
    "headers map<string, string>, http_status int, http_headers map<string, string>, payload binary"
)

_PUSHDOWN_COLUMNS = {"file", "content_length", *HEADER_COLUMNS}
_BATCH_BYTES = 4 << 20
_FILE_BYTES = 128 << 20
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


class WarcDataSource(ds.DataSource):
    """Spark data source for WARC archives.

    Options are `path`, plus `partitionBytes` for reads or `fileBytes` and `level` for writes. The
    optional `stores` holds the object store's S3A connection settings as JSON.

    Reads accept any subset of the schema. A corrupt archive fails the read with its path in the
    error. Writes are append-only and take rows of `headers` (a map of WARC fields) and `block`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", _FILE_BYTES))
        reader_cls = (
            FilteringWarcReader
            if self.options.get("pushFilters") == "true"
            else WarcReader
        )
        return reader_cls(
            self._stores(),
            self.options["path"],
            to_arrow_schema(schema),
            partition_bytes,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are never overwritten; write in the mode append")
        file_bytes = int(self.options.get("fileBytes", _FILE_BYTES))
        level = int(self.options.get("level", 3))
        return WarcWriter(self._stores(), self.options["path"], file_bytes, level)

    def _stores(self) -> ObjectStores:
        return ObjectStores(json.loads(self.options.get("stores", "{}")))


@dataclass
class _WarcPartition(ds.InputPartition):
    paths: list[str]


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(
        self, stores: ObjectStores, path: str, schema: pa.Schema, partition_bytes: int
    ):
        self._stores, self._path = stores, path
        self._layout = schema
        self._partition_bytes = partition_bytes
        self._filters: list[ds.Filter] = []

    def partitions(self) -> list[_WarcPartition]:
        """Bin-pack whole files, largest first, into partitions of up to `partitionBytes`."""
        filesystem, root = self._stores.locate(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        partitions = [_WarcPartition([])]
        current_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions = [*partitions, _WarcPartition([])]
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = self._stores.locate(self._path)
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(filesystem, path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b"")) + 1000
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._layout)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._layout)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            try:
                for record in iter_records(file):
                    headers = record.headers
                    row = {
                        name: headers.get(f.lower())
                        for name, f in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": record.unread,
                        "headers": headers,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield row | self._block_columns(record)
            except (WarcError, EOFError, OSError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error

    def _block_columns(self, record: Record) -> dict:
        selected_cols, columns = self._layout.names, {}
        if not {"http_status", "http_headers", "payload"}.isdisjoint(selected_cols):
            columns["http_status"], columns["http_headers"] = record.read_http_head()
        if "payload" in selected_cols:
            columns["payload"] = record.read_rest()
        return columns


class FilteringWarcReader(WarcReader):
    """A reader with filter pushdown. Spark rejects it unless Python source pushdown is enabled."""

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self._filters = list(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes temporary files that readers ignore, and renames only those of committed attempts."""

    def __init__(self, stores: ObjectStores, path: str, file_bytes: int, level: int):
        self._stores = stores
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = self._stores.locate(self._path)
        members = (
            compress_record(dict(headers.as_py()), block.as_py() or b"", self._level)
            for batch in iterator
            for headers, block in zip(batch["headers"], batch["block"])
        )
        paths = []
        for first_member in members:
            paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", None, 1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = self._stores.locate(self._path)
        filesystem.create_dir(root)
        for path in (path for message in messages for path in message.names):
            filesystem.move(f"{path}.open", path)


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, ds.In, ds.IsNull, ds.IsNotNull)
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _PUSHDOWN_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL's three-valued logic."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
