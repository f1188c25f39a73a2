"""Executor-side helpers that inspect a Parquet file's footer or read it with its own schema.

Files are opened with PyArrow, which reads only the byte ranges it needs.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq

from barlake.schemas import ORIGINAL_TICKER
from barlake.storage.stores import ObjectStores


def classify(
    stores: ObjectStores, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag files with a floating-point volume (`floating`) or an original ticker column (`refiled`)."""
    for batch in files:
        floating_flags, remapped_flags = [], []
        for path in batch["path"].to_pylist():
            with _open(path, stores) as parquet_file:
                floating_flags.append(_has_floating_volume(parquet_file.schema_arrow))
                remapped_flags.append(
                    ORIGINAL_TICKER in parquet_file.schema_arrow.names
                )
        batch = batch.append_column("floating", pa.array(floating_flags, pa.bool_()))
        yield batch.append_column("refiled", pa.array(remapped_flags, pa.bool_()))


def read_rows(
    layout: pa.Schema, stores: ObjectStores, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's rows with its `ticker`. A floating-point volume becomes `floating_volume`."""
    for file_info in (row for batch in files for row in batch.to_pylist()):
        with _open(file_info["path"], stores) as parquet_file:
            for data_batch in parquet_file.iter_batches(use_threads=False):
                columns_by_name = dict(
                    zip(map(str.lower, data_batch.schema.names), data_batch.columns)
                )
                columns_by_name["ticker"] = pa.repeat(
                    file_info["ticker"], len(data_batch)
                )
                if file_info.get("floating"):
                    columns_by_name["floating_volume"] = columns_by_name.pop("volume")
                columns = [
                    columns_by_name.get(field.name, pa.nulls(len(data_batch)))
                    for field in layout
                ]
                yield pa.record_batch(columns, names=layout.names).cast(layout)


def _has_floating_volume(schema: pa.Schema) -> bool:
    return any(
        f.name.lower() == "volume" and pa.types.is_floating(f.type) for f in schema
    )


def _open(path: str, stores: ObjectStores) -> pq.ParquetFile:
    fs, file_path = stores.locate(path)
    return pq.ParquetFile(file_path, filesystem=fs)
