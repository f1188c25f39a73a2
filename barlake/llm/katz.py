"""Score texts under a Katz backoff model (Katz, "Estimation of Probabilities from Sparse Data").

An n-gram seen in training gets its Good-Turing discounted count divided by its context's total.
An unseen one backs off to the next lower order, weighted so that its context's probabilities sum
to exactly 1. The mass discounted from unigrams goes to out-of-vocabulary words, which are treated
as a single token. No n-gram is pruned.

A model is stored as a directory: `counts` and `contexts` are hash-partitioned tables, and `summary`
holds model metadata. No table is broadcast. Each block of documents looks up its distinct n-grams
and contexts in the shards, and then runs the backoff recursion locally on its tokens.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from barlake.llm.frames import PACKED_ROW_WRITE_OPTIONS, write_table
from barlake.llm.ngrams import (
    BLOCK_BYTES,
    MAX_ORDER,
    Block,
    Corpus,
    iter_blocks,
    union_corpora,
    get_ngram_order,
    materialize_blocks,
)
from barlake.llm.sharded import (
    PARTIAL_SUM_SCHEMA,
    REQUEST_SCHEMA,
    SHARD_SCHEMA,
    Route,
    ShardingConfig,
    answers,
    partition_by_route,
    entries,
    look_up,
    sum_by_key,
    sum_by_key_local,
)
from barlake.llm.words import distinct, find_run_starts
from barlake.session import get_shuffle_partitions
from barlake.storage.files import child
from barlake.storage.scratch import new_scratch_path, scratch_scope

DEFAULT_ORDER = 2

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Summary:
    """Model metadata and count-of-counts statistics.

    `frequencies[n - 1][r]` is the number of n-grams seen r times. The last bin covers all higher
    counts.
    """

    order: int
    shards: int
    tokens: int
    frequencies: list[list[int]]

    @property
    def vocabulary(self) -> int:
        return sum(self.frequencies[0])

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        discounts = good_turing_discounts(self.frequencies[order - 1])
        return (
            counts - discounts[np.minimum(counts, len(discounts) - 1).astype(np.int64)]
        )

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        discounts = good_turing_discounts(self.frequencies[0])
        total, backoff_mass = _reserve_backoff_mass(
            self.tokens, discounts @ self.frequencies[0][: len(discounts)]
        )
        return np.where(counts > 0, self.discounted(1, counts), backoff_mass) / total


@dataclass(frozen=True)
class KatzModel:
    """`counts` maps n-grams to counts. `contexts` maps contexts to totals and backoff weights."""

    summary: Summary
    counts: DataFrame
    contexts: dict[int, DataFrame]


def good_turing_discounts(frequencies: list[int]) -> np.ndarray:
    """Return the Katz discount to subtract from each count, from 0 to the first undiscounted one.

    Falls back to 0.5 where the frequencies are too irregular for a discount ratio in (0, 1).
    """
    max_count = MAX_DISCOUNTED_COUNT
    counts = np.arange(1, max_count + 1)
    count_of_counts = np.array(frequencies, float)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (
            (max_count + 1) * count_of_counts[max_count + 1] / count_of_counts[1]
        )
        turing_ratio = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
        )
        ratio = (turing_ratio - correction) / (1 - correction)
        discounts = np.where(
            (ratio > 0) & (ratio < 1) & (correction < 1), counts * (1 - ratio), 0.5
        )
    return np.concatenate([[0], discounts, [0]])


def fit_katz(
    docs: DataFrame,
    path: str,
    order: int = DEFAULT_ORDER,
    block_bytes: int = BLOCK_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> KatzModel:
    """Count the n-grams of all texts, and write the model to a new directory.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each row,
    so a null or empty text has one token. Duplicate rows are counted each time. If the input is
    empty, every token is out of vocabulary.
    """
    _check_order(order)
    with scratch_scope():
        return _fit(materialize_blocks(docs, block_bytes), path, order, sharding)


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model written by `fit_katz`."""
    summary = Summary(**json.loads(spark.read.text(child(path, "summary")).first()[0]))
    read = spark.read.schema(SHARD_SCHEMA).parquet
    contexts = {
        n: read(child(path, "contexts", f"order={n}"))
        for n in range(2, summary.order + 1)
    }
    return KatzModel(summary, read(child(path, "counts")), contexts)


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    block_bytes: int = BLOCK_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each row's text.

    `score` comes from the Katz model, and `base_score` from a unigram baseline with add-one
    smoothing. Rows with duplicate or null ids are scored independently.
    """
    output_path = new_scratch_path(docs.sparkSession, "scores")
    with scratch_scope():
        return _score(
            materialize_blocks(docs, block_bytes), model, sharding, output_path
        )


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    path: str,
    order: int = DEFAULT_ORDER,
    block_bytes: int = BLOCK_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> tuple[KatzModel, DataFrame]:
    """Fit on the rows that are not `held_out` and score all rows, tokenizing only once.

    See `fit_katz` and `score_texts`. Rows where `held_out` is null are used for training.
    """
    _check_order(order)
    output_path = new_scratch_path(docs.sparkSession, "scores")
    held_out = held_out.eqNullSafe(True)
    with scratch_scope():
        train_corpus = materialize_blocks(docs.filter(~held_out), block_bytes)
        model = _fit(train_corpus, path, order, sharding)
        corpus = union_corpora(
            train_corpus, materialize_blocks(docs.filter(held_out), block_bytes)
        )
        return model, _score(corpus, model, sharding, output_path)


def _check_order(order: int) -> None:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")


def _fit(corpus: Corpus, path: str, order: int, sharding: ShardingConfig) -> KatzModel:
    spark = corpus.blocks.sparkSession
    max_keys = corpus.tokens * order
    route = sharding.route(
        max(get_shuffle_partitions(spark), max_keys // sharding.keys_per_shard),
        max_keys,
    )
    partial_counts = corpus.blocks.mapInArrow(
        partial(_count_ngrams, order, route), PARTIAL_SUM_SCHEMA
    )
    counts = write_table(
        sum_by_key(partial_counts, route, 1),
        child(path, "counts"),
        **PACKED_ROW_WRITE_OPTIONS,
    )
    summary = Summary(
        order, route.shards, corpus.tokens, _count_frequencies(counts, order)
    )
    model = KatzModel(summary, counts, {})
    # Each order's backoff weights depend on the final probabilities of the next lower order.
    for length in range(2, order + 1):
        with scratch_scope():
            block_fn = partial(_context_sums, length, route)
            sums = _map_blocks(
                corpus.blocks, route, model, length, block_fn, PARTIAL_SUM_SCHEMA
            )
            weights = sum_by_key(sums, route, 3, _totals_and_weights)
            partition_path = child(path, "contexts", f"order={length}")
            model.contexts[length] = write_table(
                weights, partition_path, **PACKED_ROW_WRITE_OPTIONS
            )
    summary_df = spark.range(1, numPartitions=1).select(
        lit(json.dumps(asdict(summary)))
    )
    summary_df.write.text(child(path, "summary"))
    return model


def _score(
    corpus: Corpus, model: KatzModel, sharding: ShardingConfig, path: str
) -> DataFrame:
    order = model.summary.order
    route = sharding.route(model.summary.shards, corpus.tokens * order)
    return write_table(
        _map_blocks(corpus.blocks, route, model, order, _score_block, _SCORE_SCHEMA),
        path,
    )


@dataclass(frozen=True)
class _TokenStats:
    """N-gram counts and context statistics for each token of a block, keyed by n-gram order."""

    summary: Summary
    counts: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]

    def probabilities(self, order: int) -> np.ndarray:
        counts = self.counts[order]
        if order == 1:
            return self.summary.word_probabilities(counts)
        totals, weights = self.contexts[order]
        backoff_probs = np.where(totals > 0, weights, 1) * self.probabilities(order - 1)
        discounted_probs = self.summary.discounted(order, counts) / np.maximum(
            totals, 1
        )
        return np.where(counts > 0, discounted_probs, backoff_probs)


def _map_blocks(
    blocks: DataFrame,
    route: Route,
    model: KatzModel,
    order: int,
    block_fn: Callable[[Block, _TokenStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each block's n-grams up to `order` and any fitted contexts, then apply `block_fn`."""
    summary = model.summary
    orders = range(1, order + 1)
    context_orders = sorted(model.contexts)

    def look_up_keys(
        table: DataFrame, keys_of: Callable, lengths, width: int
    ) -> DataFrame:
        requests = blocks.mapInArrow(
            partial(_build_lookup_requests, keys_of, lengths, route), REQUEST_SCHEMA
        )
        return look_up(requests, table, route, width).withColumn("width", lit(width))

    replies = look_up_keys(model.counts, Block.grams, orders, 1)
    if context_orders:
        contexts = reduce(DataFrame.union, model.contexts.values())
        replies = replies.union(
            look_up_keys(contexts, Block.contexts, context_orders, 2)
        )

    def process_block(row: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = Block(row)
        counts = _map_replies_to_tokens(block, Block.grams, orders, block_replies, 1)
        contexts = (
            _map_replies_to_tokens(
                block, Block.contexts, context_orders, block_replies, 2
            )
            if context_orders
            else {}
        )
        return block_fn(
            block, _TokenStats(summary, {n: c for n, (c,) in counts.items()}, contexts)
        )

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(process_block, schema)
    )


def _count_frequencies(counts: DataFrame, order: int) -> list[list[int]]:
    n_bins = MAX_DISCOUNTED_COUNT + 3

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, (ngram_counts,) = entries(batch.slice(row, 1), 1)
                bin_ids = (get_ngram_order(keys) - 1) * n_bins + np.minimum(
                    ngram_counts, n_bins - 1
                ).astype(np.int64)
                histogram = np.bincount(bin_ids, minlength=order * n_bins)
                yield pa.record_batch(
                    {"cell": np.arange(len(histogram)), "n": histogram}
                )

    histograms = counts.mapInArrow(build_histograms, "cell bigint, n bigint")
    totals = dict(histograms.groupBy("cell").sum("n").collect())
    return [
        [totals.get(n * n_bins + count, 0) for count in range(n_bins)]
        for n in range(order)
    ]


def _count_ngrams(
    order: int, route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        keys = np.sort(
            np.concatenate([block.grams(length) for length in range(1, order + 1)])
        )
        starts = find_run_starts(keys)
        counts = np.diff(starts, append=len(keys)).astype(float)
        yield from partition_by_route(
            keys[starts], route, block.number, counts[None]
        ).to_batches()


def _build_lookup_requests(
    keys_of: Callable, lengths, route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        keys = distinct(np.concatenate([keys_of(block, n) for n in lengths]))
        yield from partition_by_route(keys, route, block.number).to_batches()


def _map_replies_to_tokens(
    block: Block, keys_of: Callable, lengths, replies: pa.Table, width: int
) -> dict[int, np.ndarray]:
    """Map the replies to `_build_lookup_requests` back to the block's token positions."""
    values = answers(replies.filter(replies["width"].to_numpy() == width), width)
    unique_by_order = {
        n: np.unique(keys_of(block, n), return_inverse=True) for n in lengths
    }
    requested_keys = np.sort(
        np.concatenate([keys for keys, _ in unique_by_order.values()])
    )
    return {
        n: values[:, np.searchsorted(requested_keys, keys)[inverse]]
        for n, (keys, inverse) in unique_by_order.items()
    }


def _context_sums(
    order: int, route: Route, block: Block, evidence: _TokenStats
) -> pa.Table:
    """Compute per-context partial sums of the count, backoff mass and lower-order probability mass.

    The last two are sums over distinct n-grams, so each of an n-gram's c occurrences adds 1/c.
    """
    counts = evidence.counts[order]
    backoff_mass = 1 - evidence.summary.discounted(order, counts) / counts
    lower_order_mass = evidence.probabilities(order - 1) / counts
    keys, sums = sum_by_key_local(
        block.contexts(order),
        np.stack([np.ones(len(counts)), backoff_mass, lower_order_mass]),
    )
    return partition_by_route(keys, route, block.number, sums)


def _reserve_backoff_mass(
    totals: np.ndarray, backoff_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of 1 to contexts with no discounted counts to avoid zero probabilities."""
    return totals + (backoff_mass == 0), backoff_mass + (backoff_mass == 0)


def _totals_and_weights(sums: np.ndarray) -> np.ndarray:
    totals, backoff_mass = _reserve_backoff_mass(sums[0], sums[1])
    return np.stack(
        [totals, backoff_mass / totals / np.maximum(1 - sums[2], np.finfo(float).eps)]
    )


def _score_block(block: Block, evidence: _TokenStats) -> pa.Table:
    summary = evidence.summary
    counts = evidence.counts[1]
    baseline_probs = (counts + 1) / (summary.tokens + summary.vocabulary + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.sizes,
            "n_known": block.by_document((counts > 0).astype(np.int64)),
            "base_score": block.by_document(np.log10(baseline_probs)),
            "score": block.by_document(np.log10(evidence.probabilities(summary.order))),
        }
    )
