"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

1. Compute a 64-bit fingerprint for each text map-side, then deduplicate the fingerprints.
2. Build one index of the distinct fingerprints per segment, sharded by the segment's leading bits.
   Skewed shards are salted into several cells to keep the cell size bounded.
3. Enumerate the Hamming ball in two steps. Flipping the leading bits pairs each cell with the cells
   of neighbouring shards. The task that processes a pair of cells (a tile) flips the remaining
   bits, looks up the candidates and verifies their full Hamming distance.
4. Emit only enough edges per task to connect its matches, then compute connected components.

The search is exact: bucket sizes are not capped, and no match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from barlake.llm.frames import (
    PACKED_ROW_WRITE_OPTIONS,
    select_id_and_text,
    apply_arrow_udf,
    materialize_table,
    materialize_with_total,
    exclude_documents,
    write_table,
)
from barlake.llm.hamming import (
    BITS,
    Segment,
    hamming_ball,
    plan_segments,
    spanning_edges,
)
from barlake.llm.words import (
    WHITE_SPACE_TABLE,
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    get_run_positions,
)
from barlake.operators.conform import union_all
from barlake.operators.graphs import connected_components
from barlake.operators.joins import skew_join
from barlake.session import get_shuffle_partitions
from barlake.storage.scratch import new_scratch_path, scratch_scope

CELL_SIZE = 1 << 16

_CELL_KEY = ["segment", "shard", "cell"]
_TILES_PER_TASK = 64

# Bits are counted in eight one-byte lanes, which can overflow beyond _LANE_LIMIT hashes.
_LANE_MASK = np.uint64(0x0101010101010101)
_LANE_LIMIT = 255
_SHINGLES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: XXH64-hashed shingles of `width` words and a maximum Hamming `distance`.

    The number of `segments` does not affect the result. Lookups return few false positives as long
    as a segment has about as many possible values as there are documents, so two segments suit the
    largest corpora.
    """

    width: int = 5
    distance: int = 4
    segments: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.width < 1 or self.distance < 0 or not 2 <= self.segments <= BITS:
            raise ValueError(
                "expected a positive width, a distance and from 2 to 64 segments"
            )


def with_fingerprints(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint`, as a bigint, for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and the words of a shingle are joined with
    spaces. Repeated shingles count each time, and a text shorter than the shingle width is a single
    shingle. A bit is set if it is set in more than half of the hashes, so a tie gives 0. Null or
    blank texts have fingerprint 0.
    """
    fingerprint = apply_arrow_udf(
        partial(_compute_fingerprints, simhash), "bigint", col("text")
    )
    return select_id_and_text(docs).select("doc_id", fingerprint.alias("fingerprint"))


def find_simhash_duplicates(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and that document is kept. Texts
    without words have fingerprint zero and are matched like any others. Rows with a null id are
    never matched and always kept. Duplicate rows get the same result; if an id has several texts,
    each row is assigned by its own fingerprint.
    """
    output_path = new_scratch_path(docs.sparkSession, "simhash-groups")
    with scratch_scope():
        fingerprints = materialize_table(
            with_fingerprints(docs, simhash), "fingerprints"
        )
        deduped = (
            fingerprints.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"))
        )
        deduped, num_distinct = materialize_with_total(deduped, "classes")
        edges = _links(deduped.select("fingerprint"), num_distinct, simhash, cell_size)
        components = _assign_component_ids(deduped, edges)
        joined = skew_join(
            fingerprints, components, "fingerprint", "left", spread_by=["doc_id"]
        )
        component_id = when(col("doc_id").isNotNull(), col("component_id"))
        flagged = joined.select(
            "doc_id",
            lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return write_table(flagged, output_path)


def drop_simhash_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Drop rows whose id `find_simhash_duplicates` flags as a duplicate, keeping all columns."""
    return exclude_documents(
        docs, find_simhash_duplicates(docs, simhash).filter(~col("kept"))
    )


def _assign_component_ids(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each distinct `fingerprint` to the smallest document id in its connected component."""
    roots = connected_components(edges).toDF("fingerprint", "root")
    nodes = fingerprints.join(roots, "fingerprint", "left")
    nodes = materialize_table(
        nodes.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    component_ids = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    labelled = skew_join(nodes, component_ids, "root", spread_by=["fingerprint"])
    return labelled.select("fingerprint", "component_id")


def _links(
    codes: DataFrame, count: int, simhash: SimHashConfig, cell_size: int
) -> DataFrame:
    """Return enough edges between distinct fingerprints to connect every near-duplicate pair."""
    segments = plan_segments(simhash.distance, simhash.segments)
    lead = min(
        (count // cell_size).bit_length(), *(segment.width for segment in segments)
    )
    cells = materialize_table(
        _build_cells(codes, segments, lead, cell_size),
        "cells",
        **PACKED_ROW_WRITE_OPTIONS
    )
    tiles, count = materialize_with_total(
        _build_tiles(cells.select(*_CELL_KEY), segments, lead), "tiles"
    )
    neighbours = cells.toDF("segment", "near_shard", "near_cell", "near_codes")
    joined = tiles.join(cells, _CELL_KEY).join(neighbours, neighbours.columns[:-1])
    # Set the partition count explicitly: a tile takes far more compute than its byte size suggests.
    num_tasks = max(
        get_shuffle_partitions(codes.sparkSession), count // _TILES_PER_TASK
    )
    search = partial(_search_tiles, segments, lead, simhash.distance)
    return joined.repartition(num_tasks, *tiles.columns).mapInArrow(
        search, "one bigint, other bigint"
    )


def _build_cells(
    codes: DataFrame, segments: list[Segment], lead: int, cell_size: int
) -> DataFrame:
    """Build each segment's index, with one row of up to roughly `cell_size` `codes` per cell."""

    def get_shard_id(segment: Segment) -> Column:
        shift = segment.shift + segment.width - lead
        return shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << lead) - 1)

    shards = posexplode(array(*map(get_shard_id, segments))).alias("segment", "shard")
    entries = codes.select("fingerprint", shards)
    sizes = entries.groupBy("segment", "shard").agg(
        ceil(F.count("*") / cell_size).alias("cells")
    )
    skewed_shards = materialize_table(sizes.filter(col("cells") > 1), "crowded-shards")
    joined = skew_join(entries, skewed_shards, ["segment", "shard"], "left")
    salt = pmod(xxhash64("fingerprint"), coalesce("cells", lit(1)))
    sorted_codes = sort_array(collect_list("fingerprint")).alias("codes")
    return joined.withColumn("cell", salt).groupBy(*_CELL_KEY).agg(sorted_codes)


def _build_tiles(cells: DataFrame, segments: list[Segment], lead: int) -> DataFrame:
    """Return unique cell pairs with shards within their segment's radius, including self-pairs."""

    def build_probes(segment_id: int, segment: Segment) -> DataFrame:
        flips = explode(
            lit(np.array(hamming_ball(lead, segment.radius), np.int64))
        ).alias("flips")
        return cells.filter(col("segment") == segment_id).select("*", flips)

    probes = union_all(build_probes(*item) for item in enumerate(segments))
    probes = probes.withColumn("near_shard", col("shard").bitwiseXOR(col("flips")))
    neighbours = cells.toDF("segment", "near_shard", "near_cell")
    is_ordered = array("shard", "cell") <= array("near_shard", "near_cell")
    return probes.join(neighbours, ["segment", "near_shard"]).filter(is_ordered)


def _search_tiles(
    segments: list[Segment], lead: int, distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, (segment_id, flips) in enumerate(
            zip(batch["segment"], batch["flips"])
        ):
            shift, width, radius = segments[segment_id.as_py()]
            suffix = Segment(shift, width - lead, radius - flips.as_py().bit_count())
            cells = (
                batch[name][row].values.to_numpy() for name in ("codes", "near_codes")
            )
            endpoints = spanning_edges(
                *(cell.view(np.uint64) for cell in cells), suffix, distance
            )
            yield pa.record_batch(
                [side.view(np.int64) for side in endpoints], names=["one", "other"]
            )


def _compute_fingerprints(simhash: SimHashConfig, texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros(len(texts), np.int64)
    for chunk in iter_chunks(texts):
        data, text_idx, starts, ends = _get_shingle_spans(
            as_bytes(texts[chunk]), simhash.width
        )
        bit_counts = np.zeros((chunk.stop - chunk.start, BITS), np.int64)
        for offset in range(0, len(text_idx), _SHINGLES_PER_BATCH):
            batch = slice(offset, offset + _SHINGLES_PER_BATCH)
            _accumulate_bit_counts(
                bit_counts,
                text_idx[batch],
                _hash_shingles(data, starts[batch], ends[batch], simhash.seed),
            )
        majority = (
            2 * bit_counts > np.bincount(text_idx, minlength=len(bit_counts))[:, None]
        )
        fingerprints[chunk] = np.packbits(majority, axis=1, bitorder="little").view(
            "<i8"
        )[:, 0]
    return pa.array(fingerprints)


def _get_shingle_spans(
    texts: list[bytes], width: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, and each shingle's text index, start and end."""
    padded = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(WHITE_SPACE_TABLE), np.uint8
    )
    in_word = padded != ord(" ")
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    first_words = np.searchsorted(
        bounds[::2], lengths_to_offsets([len(text) + 1 for text in texts])
    )
    word_starts = lengths_to_offsets(bounds[1::2] - bounds[::2] + 1)
    word_counts = np.diff(first_words)
    text_idx, positions = get_run_positions(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    start_idx = first_words[text_idx] + positions
    stop_idx = np.minimum(start_idx + width, first_words[text_idx + 1])
    data = padded[1:][in_word[1:] | in_word[:-1]].tobytes()
    return data, text_idx, word_starts[start_idx], word_starts[stop_idx] - 1


def _hash_shingles(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([digest(data[start:end], seed) for start, end in spans], np.uint64)


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_idx: np.ndarray, hashes: np.ndarray
) -> None:
    """Add the number of hashes with each bit set to each text's `bit_counts`, in place."""
    is_run_start = np.diff(text_idx, prepend=-1) != 0
    is_run_start[::_LANE_LIMIT] = True
    run_starts = np.flatnonzero(is_run_start)
    lanes = [
        np.add.reduceat(hashes >> np.uint64(bit) & _LANE_MASK, run_starts)
        for bit in range(8)
    ]
    by_bit_and_byte = (
        np.stack(lanes, axis=1).astype("<u8").view(np.uint8).reshape(-1, 8, 8)
    )
    run_counts = by_bit_and_byte.swapaxes(1, 2).reshape(-1, BITS).astype(np.int64)
    np.add.at(bit_counts, text_idx[run_starts], run_counts)
