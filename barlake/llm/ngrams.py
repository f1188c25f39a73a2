"""Pack tokenized documents into blocks and compute their hashed n-grams."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from barlake.llm.frames import (
    PACKED_ROW_WRITE_OPTIONS,
    select_id_and_text,
    materialize_with_total,
)
from barlake.llm.sharded import pack, unpack
from barlake.llm.words import (
    as_bytes,
    lengths_to_offsets,
    extend_hashes,
    iter_chunks,
    hash_words,
    mix,
)

BLOCK_BYTES = 10 << 20

# The low bits of a key encode its n-gram order.
MAX_ORDER = 7

_START, _END = np.uint64(1), np.uint64(2)
_BLOCK_SCHEMA = (
    "n_tokens bigint, doc_ids array<bigint>, sizes binary, words binary, tokens binary"
)


class Corpus(NamedTuple):
    """Document blocks with unique ids, and their total token count."""

    blocks: DataFrame
    tokens: int


def union_corpora(first: Corpus, second: Corpus) -> Corpus:
    """Union two `materialize_blocks` results, assigning negative block ids to the second."""
    renumbered = second.blocks.withColumn("block", -1 - col("block"))
    return Corpus(first.blocks.union(renumbered), first.tokens + second.tokens)


def materialize_blocks(docs: DataFrame, block_bytes: int) -> Corpus:
    """Tokenize all documents into numbered blocks of about `block_bytes` of text each.

    Blocks are materialized because several steps need identical blocks, even after executor loss.
    """
    blocks = select_id_and_text(docs).mapInArrow(
        partial(_build_blocks, block_bytes), _BLOCK_SCHEMA
    )
    with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return Corpus(
        *materialize_with_total(
            with_ids, "token-blocks", col("n_tokens"), **PACKED_ROW_WRITE_OPTIONS
        )
    )


def get_ngram_order(keys: np.ndarray) -> np.ndarray:
    return (keys & MAX_ORDER).view(np.int64)


class Block:
    """A decoded token block, holding each document's words followed by an end token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.sizes = unpack(row["sizes"][0].as_py(), np.int64)
        self._starts = lengths_to_offsets(self.sizes)[:-1]
        vocabulary = unpack(row["words"][0].as_py(), np.uint64)
        self._tokens = vocabulary[unpack(row["tokens"][0].as_py(), np.int32)]

    def grams(self, order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token."""
        prefix = self.contexts(order) if order > 1 else np.zeros(1, np.uint64)
        return _tag_with_order(mix(extend_hashes(prefix, self._tokens)), order)

    def contexts(self, order: int) -> np.ndarray:
        """Return the key of the `order - 1` tokens before each token, padded with start tokens."""
        context_keys = np.roll(self.grams(order - 1), 1)
        context_keys[self._starts] = _tag_with_order(mix(np.array([_START])), order - 1)
        return context_keys

    def by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        Block(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _tag_with_order(hashes: np.ndarray, order: int) -> np.ndarray:
    return hashes & ~np.uint64(MAX_ORDER) | np.uint64(order)


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in iter_chunks(batch["text"], block_bytes):
            texts = batch["text"][block_slice]
            hashed_chunks = [
                hash_words(as_bytes(texts[chunk])) for chunk in iter_chunks(texts)
            ]
            tokens = np.concatenate(
                [np.insert(c.hashes, c.bounds[1:], _END) for c in hashed_chunks]
            )
            encoded = pa.array(tokens).dictionary_encode()
            yield pa.record_batch(
                {
                    "n_tokens": [len(tokens)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(texts)], batch["doc_id"][block_slice]
                    ),
                    "sizes": [
                        pack(np.concatenate([c.counts + 1 for c in hashed_chunks]))
                    ],
                    "words": [pack(encoded.dictionary.to_numpy())],
                    "tokens": [pack(encoded.indices.to_numpy())],
                }
            )
