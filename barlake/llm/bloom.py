"""Blocked Bloom filters over 64-bit hashes, built on the executors and broadcast.

Each hash sets five bits in one 64-bit word. Filter size is capped at `max_bytes`. An undersized
filter has a higher false positive rate, but never produces false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from barlake.llm.words import find_run_starts
from barlake.session import get_shuffle_partitions

MAX_BYTES = 64 << 20
BITS_PER_HASH = 16

_NUM_HASH_FUNCTIONS = 5
_WORDS_PER_TASK = 1_000_000
_WORD_SCHEMA = "word bigint, once bigint, twice bigint"


def build_bloom_filter(
    hashes: DataFrame, num_hashes: int, max_bytes: int = MAX_BYTES
) -> Broadcast:
    """Build a Bloom filter from a single-column DataFrame of about `num_hashes` hashes."""
    return _build_filter(
        hashes, num_hashes, "once", _filter_word_count(128 * num_hashes, max_bytes)
    )


def build_duplicate_filter(
    hashes: DataFrame,
    num_hashes: int,
    max_bytes: int = MAX_BYTES,
    bits_per_hash: int = BITS_PER_HASH,
) -> Broadcast:
    """Build a Bloom filter of duplicate hashes by keeping the bits set at least twice."""
    return _build_filter(
        hashes,
        num_hashes,
        "twice",
        _filter_word_count(bits_per_hash * num_hashes, max_bytes),
    )


def might_contain(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that may be in the filter."""
    indices, masks = _word_indices_and_masks(hashes.view(np.uint64), len(filter_words))
    return filter_words[indices] & masks == masks


def _filter_word_count(num_bits: int, max_bytes: int) -> int:
    return max(1, min(num_bits // 64, max_bytes // 8))


def _word_indices_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_NUM_HASH_FUNCTIONS):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64), masks


def _build_filter(
    hashes: DataFrame, num_hashes: int, mask_col: str, size: int
) -> Broadcast:
    """Build a sparse filter per batch, repartition by word index and merge on the executors.

    A hot hash therefore shuffles only one word per batch, and the driver collects each word at
    most once.
    """
    spark = hashes.sparkSession
    num_partitions = max(get_shuffle_partitions(spark), num_hashes // _WORDS_PER_TASK)
    merged = (
        hashes.mapInArrow(partial(_build_sparse_filters, size), _WORD_SCHEMA)
        .repartition(num_partitions, "word")
        .mapInArrow(_merge_partition, _WORD_SCHEMA)
    )
    nonzero_words = (
        merged.filter(merged[mask_col] != 0).select("word", mask_col).toArrow()
    )
    filter_words = np.zeros(size, np.int64)
    filter_words[nonzero_words["word"].to_numpy()] = nonzero_words[mask_col].to_numpy()
    return spark.sparkContext.broadcast(filter_words.view(np.uint64))


def _build_sparse_filters(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices, masks = _word_indices_and_masks(
            batch.column(0).to_numpy().view(np.uint64), size
        )
        yield _merge_words(indices, masks.view(np.int64), np.zeros_like(indices))


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        yield _merge_words(
            *(column.to_numpy() for column in pa.Table.from_batches(batch_list).columns)
        )


def _merge_words(
    indices: np.ndarray, once_masks: np.ndarray, twice_masks: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(indices)
    starts = find_run_starts(indices[order])
    once_masks = once_masks[order]
    twice_masks = np.bitwise_or.reduceat(twice_masks[order], starts)
    for bit in range(64):
        twice_masks |= (np.add.reduceat(once_masks >> bit & 1, starts) > 1).astype(
            np.int64
        ) << bit
    columns = [
        indices[order][starts],
        np.bitwise_or.reduceat(once_masks, starts),
        twice_masks,
    ]
    return pa.record_batch(columns, names=["word", "once", "twice"])
