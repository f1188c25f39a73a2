"""Fit an unsupervised topic model with spherical k-means over hashed terms.

Each document is represented by the set of hash buckets of its longer words, weighted by inverse
document frequency (IDF). Texts are read once, and iterations read only those sets. Each task emits
one count per topic and bucket, and integer counts make the result independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from barlake.llm.frames import (
    apply_arrow_udf,
    materialize_table,
    uniform_sample,
    sanitize_text,
)
from barlake.llm.words import (
    Words,
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    distinct,
    hash_words,
)
from barlake.storage.scratch import scratch_scope

NUM_TOPICS = 8
NUM_PASSES = 3
MAX_SEED_DOCUMENTS = 1000

_NUM_BUCKETS = 1 << 14
_BUCKET_DTYPE = np.dtype("<u2")
_MIN_TERM_BYTES = 5

_SEED_DOCUMENTS_PER_TOPIC = 10
_STARTS, _STEPS_PER_START, _CANDIDATES = 4, 6, 12


class Terms(NamedTuple):
    """Each document's distinct hash buckets, concatenated, and the bucket count per document."""

    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Terms":
        doc_idx = np.repeat(np.arange(len(words.counts)), words.counts)
        flat_idx = doc_idx * _NUM_BUCKETS + (words.hashes & (_NUM_BUCKETS - 1)).view(
            np.int64
        )
        doc_idx, buckets = np.divmod(
            distinct(flat_idx[words.sizes >= _MIN_TERM_BYTES]), _NUM_BUCKETS
        )
        return cls(
            buckets.astype(_BUCKET_DTYPE),
            np.bincount(doc_idx, minlength=len(words.counts)),
        )

    @classmethod
    def unpacked(cls, packed: pa.Array) -> "Terms":
        rows = as_bytes(packed)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.frombuffer(b"".join(rows), _BUCKET_DTYPE),
            sizes // _BUCKET_DTYPE.itemsize,
        )

    def by_document(self) -> list[np.ndarray]:
        return np.split(self.buckets, lengths_to_offsets(self.counts)[1:-1])


@dataclass(frozen=True)
class Topics:
    """Topic model where bucket b adds `affinities[t, b]` to a document's similarity to topic t."""

    affinities: np.ndarray

    @classmethod
    def single(cls) -> "Topics":
        return cls(np.ones((1, _NUM_BUCKETS), np.float32))

    @classmethod
    def around(cls, term_counts: np.ndarray, idf: np.ndarray) -> "Topics":
        """Build topics whose centroids are the L2-normalized, IDF-weighted term counts."""
        centroids = term_counts * idf
        norms = np.linalg.norm(centroids, axis=1, keepdims=True)
        return cls((idf * centroids / np.where(norms > 0, norms, 1)).astype(np.float32))

    def nearest(self, terms: Terms) -> np.ndarray:
        """Return each document's most similar topic (first on ties), or -1 if it has no terms."""
        labels = np.full(len(terms.counts), -1)
        has_terms = terms.counts > 0
        starts = lengths_to_offsets(terms.counts)[:-1][has_terms]
        buckets = terms.buckets.astype(np.intp)
        similarities = [
            np.add.reduceat(weights[buckets], starts) for weights in self.affinities
        ]
        labels[has_terms] = np.argmax(similarities, axis=0)
        return labels

    def tally(self, terms: Terms) -> np.ndarray:
        """Assign documents to their nearest topic and count documents per topic and bucket."""
        flat_idx = (
            np.repeat(self.nearest(terms), terms.counts) * _NUM_BUCKETS + terms.buckets
        )
        return np.bincount(flat_idx, minlength=self.affinities.size).reshape(
            -1, _NUM_BUCKETS
        )


def fit_topics(
    docs: DataFrame,
    num_topics: int = NUM_TOPICS,
    num_passes: int = NUM_PASSES,
    seed_documents: int = MAX_SEED_DOCUMENTS,
) -> Topics:
    """Fit at most `num_topics` topics to the words of five or more bytes in the `text` column.

    Centroids are initialized from up to `seed_documents` distinct documents, with at most one topic
    per ten seed documents. IDF weights and up to `num_passes` centroid updates are computed from
    all rows, including duplicates. Texts without qualifying words are ignored, and a corpus without
    any yields a single topic.
    """
    if num_topics < 1 or seed_documents < 1:
        raise ValueError(
            "there must be at least one topic and one document to start from"
        )
    packed = docs.select(
        apply_arrow_udf(_pack_terms, "binary", sanitize_text()).alias("terms")
    )
    with scratch_scope():
        corpus = materialize_table(packed.filter(length("terms") > 0), "terms")
        seeds = Terms.unpacked(
            uniform_sample(corpus, seed_documents, "terms").toArrow()["terms"]
        )
        num_topics = min(num_topics, len(seeds.counts) // _SEED_DOCUMENTS_PER_TOPIC)
        if num_topics <= 1:
            return Topics.single()
        (doc_freqs,) = _aggregate_topic_terms(corpus, Topics.single())
        idf = np.log((doc_freqs.max() + 2) / (doc_freqs + 1))
        model = _init_topics(seeds, idf, num_topics)
        for _ in range(num_passes):
            prev_model, model = model, Topics.around(
                _aggregate_topic_terms(corpus, model), idf
            )
            if np.array_equal(prev_model.affinities, model.affinities):
                break
        return model


def _pack_terms(texts: pa.Array) -> pa.Array:
    parts = (
        Terms.of(hash_words(as_bytes(texts[chunk]))) for chunk in iter_chunks(texts)
    )
    return pa.array(
        [doc.tobytes() for terms in parts for doc in terms.by_document()], pa.binary()
    )


def _aggregate_topic_terms(corpus: DataFrame, model: Topics) -> np.ndarray:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.affinities.size, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["terms"]):
                counts += model.tally(Terms.unpacked(batch["terms"][chunk])).ravel()
        flat_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_idx, "n": counts[flat_idx]})

    partial_counts = corpus.mapInArrow(count_terms, "cell bigint, n bigint")
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        sums["cell"].to_numpy(), sums["n"].to_numpy(), model.affinities.size
    )
    return totals.reshape(-1, _NUM_BUCKETS)


def _init_topics(seeds: Terms, idf: np.ndarray, num_topics: int) -> Topics:
    """Run k-means on the seed documents several times and return the most cohesive clustering."""

    def run_kmeans(random_seed: int) -> np.ndarray:
        term_counts = _select_diverse_seeds(
            seeds, idf, num_topics, np.random.default_rng(random_seed)
        )
        for _ in range(_STEPS_PER_START):
            term_counts = Topics.around(term_counts, idf).tally(seeds)
        return term_counts

    def score_cohesion(term_counts: np.ndarray) -> float:
        return np.linalg.norm(term_counts * idf, axis=1).sum()

    return Topics.around(max(map(run_kmeans, range(_STARTS)), key=score_cohesion), idf)


def _select_diverse_seeds(
    seeds: Terms, idf: np.ndarray, num_topics: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the term counts of one seed document per topic.

    Each seed is the randomly sampled candidate least similar to the seeds already selected.
    """
    documents = seeds.by_document()
    selected = np.zeros((num_topics, _NUM_BUCKETS))
    for term_counts in selected:
        weights = Topics.around(selected, idf).affinities
        indices = rng.choice(
            len(documents), _CANDIDATES, p=seeds.counts / seeds.counts.sum()
        )
        candidates = [documents[index] for index in indices]
        similarities = [
            weights[:, doc].sum(axis=1).max() / np.linalg.norm(idf[doc])
            for doc in candidates
        ]
        term_counts[candidates[np.argmin(similarities)]] = 1
    return selected
