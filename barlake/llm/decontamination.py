"""Find documents that contain benchmark passages, allowing for a few word substitutions.

A spaced seed hashes the words at the 1 positions of a mask and skips those at the 0 positions.
Documents and benchmark items are joined on these seeds, and each candidate is verified against its
surrounding words. Words are lowercased runs of letters and digits, so matching ignores case,
punctuation and formatting. In scripts written without spaces, each character counts as a word.
"""

import itertools
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from barlake.llm.bloom import build_bloom_filter, might_contain
from barlake.llm.frames import (
    select_id_and_text,
    materialize_table,
    materialize_with_total,
    exclude_documents,
    write_table,
)
from barlake.llm.words import (
    as_bytes,
    extend_hashes,
    iter_chunks,
    hash_words,
    mix,
    make_translation_table,
)
from barlake.operators.joins import skew_join
from barlake.storage.scratch import new_scratch_path, scratch_scope

_PUNCTUATION_SPLIT_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

# Characters of unspaced scripts become separate words; non-ASCII punctuation and symbols are dropped.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
_NON_ASCII_BREAK_PATTERN = rf"[^\x00-\x7F\pL\pN\pM]|({_UNSPACED_SCRIPT_PATTERN})"

# Sentinel for positions before a text's first word and after its last.
_PADDING_HASH = 0
_SEED_SCHEMA = (
    "id bigint, seed bigint, position bigint, n_words bigint, around array<bigint>"
)


def _offsets(mask: str) -> list[int]:
    if set(mask) - {"0", "1"} or mask[:1] != "1" or mask[-1] != "1":
        raise ValueError(
            f"a mask is made of ones and zeros, with a one at each end: {mask!r}"
        )
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed matching.

    An overlap is a `window` of aligned words with at most `substitutions` mismatches. Shorter items
    are seeded with `short_masks` and compared in full, with the tolerance scaled to their length
    and rounded down: by default, one mismatch for seven or more words. Overlaps with fewer than
    `evidence` matching words are reported, but are too likely to be coincidental to count as
    contamination.

    The masks must be lossless: for any substitution positions, some mask must fit within the
    compared words with no substitution at a 1 position. Lossy masks are rejected, so there are no
    false negatives.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2
    short_masks: tuple[str, ...] = ("11011",)
    evidence: int = 7

    def __post_init__(self):
        for length in range(1, self.window + 1):
            placements = [
                {shift + offset for offset in _offsets(mask)}
                for mask in self.masks_for(length)
                for shift in range(length - len(mask) + 1)
            ]
            for replaced in itertools.combinations(
                range(length), self.tolerance(length)
            ):
                if not any(placement.isdisjoint(replaced) for placement in placements):
                    raise ValueError(
                        f"the masks miss changes at {replaced} of {length} words"
                    )

    def tolerance(self, length: int) -> int:
        """Return the number of mismatches allowed when comparing `length` words."""
        return length * self.substitutions // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the seed masks to use when comparing `length` words."""
        if length == self.window:
            return self.masks
        return self.short_masks if self.tolerance(length) else ("1" * length,)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping (`doc_id`, `item_id`), with `matched_words` and `first_word`.

    `matched_words` counts the matching words in the best window, and `first_word` is the position
    of the first verified seed in the document. Single-word items are matched too; null items and
    items without words match nothing. A passage shared by several items is reported for each of
    them. Rows with the same id, including a null id, are treated as one document.
    """
    output_path = new_scratch_path(docs.sparkSession, "overlaps")
    with scratch_scope():
        matches, members = _find_matches(docs, benchmark, seeds)
        pairs = _expand_item_sets(
            materialize_table(matches.drop("item_id"), "matches"), members
        )
        overlaps = pairs.groupBy("doc_id", "item_id").agg(
            F.max("matched_words").alias("matched_words"),
            F.min("first_word").alias("first_word"),
        )
        return write_table(overlaps, output_path)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the overlap stats `n_items` and `matched_words` per row.

    `item_id` is the best-matching item, with ties broken by the smallest id. A row whose overlaps
    are all below `seeds.evidence` is considered clean and flagged `inconclusive`. Rows with the
    same id, including a null id, get the same result.
    """
    sort_key = struct(-col("matched_words"), isnull("item_id"), "item_id")
    output_path = new_scratch_path(docs.sparkSession, "marks")
    with scratch_scope():
        matches, members = _find_matches(docs, benchmark, seeds)
        best_matches = matches.groupBy("doc_id").agg(
            sort_array(collect_set("item_set")).alias("item_sets"),
            min_by("item_id", sort_key).alias("item_id"),
            F.max("matched_words").alias("matched_words"),
        )
        best_matches = materialize_table(
            best_matches.withColumn("combination", xxhash64("item_sets")),
            "best-matches",
        )
        # Count items once per combination of item sets, so a passage shared by many documents and
        # many items does not explode into one row per document-item pair.
        item_sets = best_matches.select(
            "combination", explode("item_sets").alias("item_set")
        ).distinct()
        items = (
            _expand_item_sets(item_sets, members)
            .select("combination", "item_id")
            .distinct()
        )
        item_counts = materialize_table(
            items.groupBy("combination").agg(F.count("*").alias("n_items")), "counts"
        )
        matches_with_counts = skew_join(
            best_matches.drop("item_sets"), item_counts, "combination"
        )
        match_stats = write_table(matches_with_counts.drop("combination"), output_path)
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct(col("doc_id").cast("bigint").alias("id")).alias("name")
    keyed_docs = docs.select("doc_id", join_key, spark_partition_id().alias("origin"))
    match_stats = match_stats.select(join_key, "n_items", "item_id", "matched_words")
    docs_with_stats = skew_join(
        keyed_docs, match_stats, "name", "left", spread_by=["origin"]
    )
    matched_words = coalesce("matched_words", lit(0))
    return docs_with_stats.select(
        "doc_id",
        (matched_words >= max(seeds.evidence, 1)).alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        matched_words.alias("matched_words"),
        matched_words.between(1, seeds.evidence - 1).alias("inconclusive"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that `mark_contaminated` considers clean, with their original columns."""
    output_path = new_scratch_path(docs.sparkSession, "contaminated")
    with scratch_scope():
        matches, _ = _find_matches(docs, benchmark, seeds)
        conclusive_matches = matches.filter(col("matched_words") >= seeds.evidence)
        contaminated_ids = write_table(conclusive_matches.select("doc_id"), output_path)
    if not contaminated_ids.filter(col("doc_id").isNull()).isEmpty():
        docs = docs.filter(col("doc_id").isNotNull())
    return exclude_documents(docs, contaminated_ids)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the (`doc_id`, `item_set`) matches and the mapping from `item_set` to `item_id`.

    Items that share a seed and its surrounding words form a set, identified by a hash of their ids,
    so each candidate is verified once per set. Each match includes the set's smallest `item_id`.
    """
    context_cols = ["seed", "expected"]
    item_seeds = materialize_table(_benchmark_seeds(benchmark, seeds), "item-seeds")
    seed_index = item_seeds.groupBy(*context_cols).agg(
        bit_xor(xxhash64("item_id")).alias("item_set"),
        F.min("item_id").alias("item_id"),
        F.min("n_words").alias("n_words"),
    )
    seed_index, seed_count = materialize_with_total(seed_index, "benchmark-seeds")
    # The Bloom filter prunes nearly all corpus seeds before the join. Its size is capped, so a
    # very large benchmark lets more false positives into the shuffle.
    bloom_filter = build_bloom_filter(seed_index.select("seed"), seed_count)
    lengths = [row.n_words for row in seed_index.select("n_words").distinct().collect()]
    doc_seeds = select_id_and_text(docs).mapInArrow(
        partial(_extract_seeds, seeds, lengths, bloom_filter), _SEED_SCHEMA
    )
    doc_seeds = materialize_table(
        doc_seeds.withColumnRenamed("id", "doc_id").drop("n_words"), "seeds"
    )
    candidates = skew_join(
        doc_seeds, seed_index, "seed", spread_by=["doc_id", "position"]
    )
    min_matches = lit(
        [length - seeds.tolerance(length) for length in range(seeds.window + 1)]
    )
    verified = candidates.withColumn("matched", _max_window_matches(seeds.window))
    verified = verified.filter(
        col("matched") >= min_matches[col("n_words").cast("int")]
    )
    matches = verified.groupBy("doc_id", "item_set").agg(
        F.min("item_id").alias("item_id"),
        F.max("matched").alias("matched_words"),
        F.min("position").alias("first_word"),
    )
    # Every context of a set is shared by all its items, so one is enough to recover the members.
    set_contexts = seed_index.groupBy("item_set").agg(
        F.min(xxhash64(*context_cols)).alias("context")
    )
    item_contexts = item_seeds.select(
        xxhash64(*context_cols).alias("context"), "item_id"
    )
    return matches, skew_join(item_contexts, set_contexts, "context").drop("context")


def _expand_item_sets(df: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each row into one row per `item_id` in its `item_set`."""
    return skew_join(df, materialize_table(members, "item-sets"), "item_set")


def _benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    extract_item_seeds = partial(
        _extract_seeds, seeds, range(1, seeds.window + 1), None
    )
    item_seeds = select_id_and_text(benchmark, "item_id").mapInArrow(
        extract_item_seeds, _SEED_SCHEMA
    )
    keys = ("seed", col("around").alias("expected"), col("id").alias("item_id"))
    return item_seeds.groupBy(*keys).agg(F.min("n_words").alias("n_words"))


def _max_window_matches(window: int) -> Column:
    """Return the maximum number of matching words in any window that contains the seed."""
    match_flags = zip_with(
        "around", "expected", lambda a, b: ((a == b) & (a != _PADDING_HASH)).cast("int")
    )
    starts = sequence(lit(1), size("around") - window + 1)
    return array_max(
        transform(
            starts,
            lambda start: aggregate(F.slice(match_flags, start, window), lit(0), _add),
        )
    )


def _add(total: Column, value: Column) -> Column:
    return total + value


def _extract_seeds(
    seeds: SpacedSeeds,
    lengths: Sequence[int],
    wanted: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield seeds and their surrounding words for the given comparison `lengths`.

    For documents, only seeds that pass the Bloom filter `wanted` are emitted. Without a filter, the
    texts are benchmark items, and each emits the seeds for its own comparison length, `n_words`.
    """
    masks = sorted({mask for length in lengths for mask in seeds.masks_for(length)})
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            normalized = pc.replace_substring_regex(
                batch["text"][chunk], _NON_ASCII_BREAK_PATTERN, r" \1 "
            )
            words = hash_words(
                as_bytes(pc.utf8_lower(normalized)), _PUNCTUATION_SPLIT_TABLE
            )
            # Insert one window of padding before and after each text.
            stream = np.insert(
                words.hashes, np.repeat(words.bounds, seeds.window), _PADDING_HASH
            )
            starts = words.bounds[:-1] + seeds.window * np.arange(1, len(words.bounds))
            window_lengths = np.minimum(words.counts, seeds.window)
            for mask in masks:
                positions, hashes = _masked_hashes(stream, mask)
                if wanted is not None:
                    is_candidate = might_contain(wanted.value, hashes)
                    positions = positions[is_candidate]
                    hashes = hashes[is_candidate]
                text_idx = np.searchsorted(starts, positions, "right") - 1
                if wanted is None:
                    applicable_lengths = [
                        length for length in lengths if mask in seeds.masks_for(length)
                    ]
                    uses_mask = np.isin(window_lengths[text_idx], applicable_lengths)
                    positions = positions[uses_mask]
                    hashes = hashes[uses_mask]
                    text_idx = text_idx[uses_mask]
                context = stream[
                    positions[:, None]
                    + np.arange(len(mask) - seeds.window, seeds.window)
                ]
                offsets = np.arange(len(positions) + 1) * context.shape[1]
                yield pa.record_batch(
                    {
                        "id": batch.column(0)[chunk].take(text_idx),
                        "seed": hashes.view(np.int64),
                        "position": positions - starts[text_idx],
                        "n_words": window_lengths[text_idx],
                        "around": pa.ListArray.from_arrays(
                            offsets, context.ravel().view(np.int64)
                        ),
                    }
                )


def _masked_hashes(stream: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the mask fits within a single text, and the seed hash at each."""
    count = len(stream) - len(mask) + 1
    hashes = np.full(count, zlib.crc32(mask.encode()), np.uint64)
    for offset in _offsets(mask):
        hashes = extend_hashes(hashes, stream[offset : offset + count])
    positions = np.flatnonzero(
        (stream[:count] != _PADDING_HASH) & (stream[-count:] != _PADDING_HASH)
    )
    return positions, mix(hashes[positions])
