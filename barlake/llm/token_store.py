"""Write and read a corpus as Huffman-coded token ids, sorted by `doc_id`.

A store is a directory of three tables. Parquet is used only as a container, so that writes go
through Spark's committers and work on any file system.

- `code`: `token_id` and its code length in `bits`. The lengths define the canonical Huffman code.
- `segments`: consecutive whole documents as one bit string, with a checkpoint per block of ids.
  `shard` is the `doc_id` range partition, and `offset` is the segment's token offset within it.
- `shards`: the global token offset of each shard. It is written last and marks the store complete.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from barlake.llm.frames import (
    PACKED_ROW_WRITE_OPTIONS,
    select_id_and_text,
    materialize_with_total,
    write_table,
)
from barlake.llm.huffman import HuffmanCode, code_lengths
from barlake.llm.tokenizing import BatchTokenizer
from barlake.llm.words import as_bytes, lengths_to_offsets, iter_chunks
from barlake.session import get_shuffle_partitions
from barlake.storage.files import child
from barlake.storage.scratch import scratch_scope

MAX_CODE_BITS = 18
IDS_PER_SHARD = 64_000_000

_CODEBOOK_SCHEMA = "token_id int, bits int"
_SHARD_SCHEMA = "shard int, start bigint"
_SEGMENT_SCHEMA = (
    "shard int, offset bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
    "checkpoints array<bigint>, bits binary"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    max_bits: int = MAX_CODE_BITS,
) -> None:
    """Tokenize every text, append `end_id` to each, and write the token ids to a new directory.

    The whole store shares one codebook, built from global token frequencies, with no codeword
    longer than `max_bits`. A null or empty text is stored as just `end_id`. Rows with a duplicate
    `doc_id` are all stored, ordered by checksum, and null document ids sort first.

    The driver reads `tokenizer_file` and broadcasts it to the executors.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.min_scalar_type(vocab_size - 1)
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), end_id, id_type
    )
    tokenized = select_id_and_text(docs).mapInArrow(
        tokenize, "doc_id bigint, ids binary"
    )
    with scratch_scope():
        # Materialized row ids let a heavily skewed doc_id be split across shards deterministically.
        tokenized, total_bytes = materialize_with_total(
            tokenized.withColumn("number", monotonically_increasing_id()),
            "token-ids",
            octet_length("ids"),
        )
        lengths = code_lengths(
            _collect_id_counts(tokenized, vocab_size, id_type), max_bits
        )
        used_ids = np.flatnonzero(lengths)
        codebook = pa.table({"token_id": used_ids, "bits": lengths[used_ids]})
        write_table(
            spark.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(1),
            child(path, "code"),
        )

        num_shards = max(
            get_shuffle_partitions(spark),
            total_bytes // id_type.itemsize // IDS_PER_SHARD,
        )
        sort_keys = ("doc_id", "checksum", "number")
        segments = (
            tokenized.withColumn("checksum", crc32("ids"))
            .repartitionByRange(num_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(spark_partition_id().alias("shard"), "doc_id", "ids")
            .mapInArrow(partial(_encode_shard, lengths, id_type), _SEGMENT_SCHEMA)
        )
        segments = write_table(
            segments, child(path, "segments"), **PACKED_ROW_WRITE_OPTIONS
        )
    write_table(_compute_shard_offsets(segments), child(path, "shards"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each document.

    `ids` holds little-endian unsigned 32-bit integers; read them with `np.frombuffer(ids, "<u4")`.
    """
    codebook = (
        spark.read.schema(_CODEBOOK_SCHEMA).parquet(child(path, "code")).toArrow()
    )
    used_ids = codebook["token_id"].to_numpy()
    lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    lengths[used_ids] = codebook["bits"].to_numpy()
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(child(path, "shards"))
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(child(path, "segments"))
    return segments.join(shards, "shard").mapInArrow(
        partial(_decode, lengths), _DOCUMENT_SCHEMA
    )


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace `ids` with `ids_crc32` in the output of `read_token_store`, to audit a store."""
    return documents.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _collect_id_counts(
    tokenized: DataFrame, vocabulary: int, id_type: np.dtype
) -> np.ndarray:
    """Return token frequencies, collecting at most one row per vocabulary id to the driver."""
    count_ids = partial(_count_ids, vocabulary, id_type)
    partial_counts = tokenized.select("ids").mapInArrow(
        count_ids, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_shard_offsets(segments: DataFrame) -> DataFrame:
    """Compute the global token offset of each shard.

    The unpartitioned window processes only one row per shard, that is, per write task.
    """
    sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    running_total = F.sum("size").over(Window.orderBy("shard"))
    return sizes.select("shard", (running_total - col("size")).alias("start"))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` and return the raw bytes of each slice as one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _tokenize(
    definition: Broadcast,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = BatchTokenizer(definition.value)
    for batch in batches:
        ids, offsets = tokenizer(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        ids = _to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _count_ids(
    vocabulary: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary, np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["ids"]):
            ids = np.frombuffer(b"".join(as_bytes(batch["ids"][chunk])), id_type)
            counts += np.bincount(ids, minlength=vocabulary)
    used_ids = np.flatnonzero(counts)
    yield pa.record_batch({"token_id": used_ids, "n": counts[used_ids]})


def _encode_shard(
    lengths: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec, offset = HuffmanCode(lengths), 0
    for batch in batches:
        for chunk in iter_chunks(batch["ids"]):
            documents = as_bytes(batch["ids"][chunk])
            ids = np.frombuffer(b"".join(documents), id_type)
            bits, checkpoints = codec.encode(ids)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(documents)], batch["doc_id"][chunk]
                    ),
                    "doc_sizes": [
                        [len(document) // id_type.itemsize for document in documents]
                    ],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                }
            )
            offset += len(ids)


def _decode(
    lengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = HuffmanCode(lengths)
    for batch in batches:
        for row in range(len(batch)):
            (segment,) = batch.slice(row, 1).to_pylist()
            ids = codec.decode(
                segment["bits"], segment["checkpoints"], segment["n_ids"]
            )
            doc_offsets = lengths_to_offsets(segment["doc_sizes"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + segment["offset"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": _to_binary_array(ids.astype("<u4"), doc_offsets),
                }
            )
