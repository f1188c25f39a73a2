"""Executor-side helpers for appending many small Parquet files on a mounted file system.

Without its native library, Hadoop spawns a process for each file and directory it creates on a
mount, and Spark then commits the files one by one on the driver. With one file per symbol, this
takes far longer than writing the rows. Here, tasks write with PyArrow and move the files themselves.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Column types and codecs for which Spark reads this writer's output the same way as its own.
SUPPORTED_TYPES = {
    "string",
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp_ntz",
}
SUPPORTED_CODECS = {"snappy", "gzip", "zstd"}

WRITE_RESULT_SCHEMA = "folder string, file string, rows bigint"

_GROUP_ROWS = 2**19
_ROW_GROUP_BYTES = 64 * 2**20


def write_files(
    stage: str,
    keys: Sequence[str],
    folder_of: Callable[[str, str | None], str],
    codec: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write rows presorted by `keys` to `stage`, one file per partition, and yield each file's metadata.

    File names are unique per task attempt, so the output of a failed attempt is never reported.
    """
    attempt_id = uuid.uuid4().hex
    for file_index, (key, keyed_batches) in enumerate(
        groupby(_split_batches_by_key(batches, keys), itemgetter(0))
    ):
        file = Path(
            stage, attempt_id, f"part-{attempt_id}-{file_index:05d}.{codec}.parquet"
        )
        if not file_index:
            file.parent.mkdir(parents=True)
        row_count = _write_parquet_file(file, map(itemgetter(1), keyed_batches), codec)
        partition_dir = "/".join(map(folder_of, keys, key))
        yield pa.record_batch(
            {"folder": [partition_dir], "file": [str(file)], "rows": [row_count]}
        )


def move_files(target: str, written: Iterable[Sequence]) -> None:
    """Move the files reported by `write_files` into their partitions. Retries skip moved files."""
    for partition_dir, file, _ in written:
        destination = Path(target, partition_dir, os.path.basename(file))
        destination.parent.mkdir(parents=True, exist_ok=True)
        with suppress(FileNotFoundError):
            os.rename(file, destination)
        if not destination.exists():
            raise OSError(f"could not move {file} to {destination}")


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each batch into runs of equal keys, yielding the key values and the remaining columns."""
    for batch in batches:
        run_ends = {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        key_arrays, values = [batch[key] for key in keys], batch.drop_columns(keys)
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield tuple(key_array[start].as_py() for key_array in key_arrays), values[
                start:end
            ]


def _write_parquet_file(file: Path, runs: Iterator[pa.RecordBatch], codec: str) -> int:
    """Write a Parquet file one row group at a time to bound memory use, and return its row count."""
    row_groups = _iter_row_groups(runs)
    row_group, row_count = next(row_groups), 0
    options = {"compression": codec, "store_schema": False, "write_page_checksum": True}
    with pa.OSFile(str(file), "wb") as sink, pa.BufferedOutputStream(
        sink, 2**16
    ) as buffered_sink:
        with pq.ParquetWriter(buffered_sink, row_group.schema, **options) as writer:
            while row_group is not None:
                writer.write_table(row_group)
                row_count += len(row_group)
                row_group = next(row_groups, None)
    return row_count


def _iter_row_groups(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count, size_bytes = [], 0, 0
    for batch in runs:
        buffer.append(batch)
        row_count = row_count + len(batch)
        size_bytes = size_bytes + batch.get_total_buffer_size()
        if row_count >= _GROUP_ROWS or size_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, row_count, size_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)
