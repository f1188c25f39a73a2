"""Cluster near-duplicate documents using MinHash LSH over word shingles.

1. Sketch each text and collapse texts with identical shingle sets into one equivalence class.
2. Assign classes to the same bucket when their signatures match across a whole band.
3. Compare each bucket member with the bucket's first member. This takes linear time and connects
   most of a near-duplicate cluster, even a very large one.
4. Split buckets that still contain multiple components into bounded-size tiles. Each tile emits a
   spanning forest of the candidate pairs that pass the sketch filter. If any is a false positive,
   the tiles then emit every cross-component pair that passes the filter.

Every candidate pair passes the signature check and is then verified on the full shingle sets.
Bucket size is not capped, so two near duplicates that share a band always end up in the same
component. Connected components are computed by alternating large-star and small-star steps.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from barlake.llm.bloom import build_bloom_filter, might_contain
from barlake.llm.frames import (
    select_id_and_text,
    materialize_table,
    materialize_with_total,
    exclude_documents,
    write_table,
)
from barlake.llm.minhash import (
    SIGNATURE_TYPE,
    MinHash,
    hamming_distance,
    fold_bitmap,
    parity_bitmap,
    set_digest,
)
from barlake.llm.words import lengths_to_offsets, iter_chunks
from barlake.operators.graphs import connected_components
from barlake.operators.joins import skew_join
from barlake.operators.profiles import build_key_profile
from barlake.storage.scratch import new_scratch_path, scratch_scope

CELL_SIZE = 512

_SKETCH_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, signature binary, parity binary"
)
_SHINGLE_SET_SCHEMA = "doc_id bigint, digest binary, members array<bigint>"
_PAIR_SCHEMA = "one bigint, other bigint"


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size
    forms a single shingle. `component_id` is the smallest id in the connected component, and that
    document is kept. Documents with no words or a null id are never matched and always kept.
    Duplicate rows get the same result. Each id should identify one text; an id shared by different
    texts may merge their clusters.
    """
    output_path = new_scratch_path(docs.sparkSession, "near-duplicates")
    texts = select_id_and_text(docs)
    with scratch_scope():
        sketches = materialize_table(
            texts.mapInArrow(partial(_compute_sketches, minhash), _SKETCH_SCHEMA),
            "sketches",
        )
        classes = materialize_table(_equivalence_classes(sketches), "classes")
        components = _find_components(texts, classes, minhash, cell_size)
        roots = classes.join(components, "doc_id", "left").select(
            "digest", coalesce("component", "doc_id").alias("component")
        )
        labelled = skew_join(
            sketches.drop("signature", "parity"),
            roots,
            "digest",
            "left",
            spread_by=["doc_id"],
        )
        component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
        flagged = labelled.select(
            "doc_id",
            col("size").alias("n_shingles"),
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return write_table(flagged, output_path)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, preserving the input schema."""
    duplicates = near_duplicates(docs, minhash).filter(~col("kept"))
    return exclude_documents(docs, duplicates)


def _equivalence_classes(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches by shingle set, keeping the smallest id as the representative."""
    eligible = sketches.filter((col("size") > 0) & col("doc_id").isNotNull())
    sketch_cols = (first(name).alias(name) for name in ("size", "signature", "parity"))
    return eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_cols)


def _find_components(
    texts: DataFrame, classes: DataFrame, minhash: MinHash, cell_size: int
) -> DataFrame:
    """Return the `component` of each class that is connected to a class with a smaller id."""
    members, count = materialize_with_total(
        _bucket_members(classes, minhash), "buckets"
    )
    sets = materialize_table(
        _shingle_sets(texts, members, count // minhash.bands, minhash), "sets"
    )
    sketches = classes.drop("digest")

    edges, _ = _verify_pairs(
        _candidates_with_bucket_first(members, sketches, minhash), sets, minhash
    )
    components = connected_components(edges).toDF("doc_id", "component")
    # Buckets with two members are already resolved.
    members = members.filter(col("population") > 2).select("bucket", "doc_id")
    for spanning_only in (True, False):
        cells, count = materialize_with_total(
            _split_unresolved_buckets(members, components, cell_size), "cells"
        )
        if not count:
            break
        candidates = _candidates_in_tiles(cells, sketches, minhash, spanning_only)
        edges, (num_candidates, num_verified) = _verify_pairs(candidates, sets, minhash)
        if num_verified:
            components = connected_components(components.union(edges)).toDF(
                "doc_id", "component"
            )
        if num_verified == num_candidates:
            break
        members = cells.select("bucket", "doc_id")
    return components


def _bucket_members(classes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a row per class and band in a non-singleton bucket, with the bucket's `first` id."""
    band_bytes = minhash.rows * SIGNATURE_TYPE.itemsize
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = classes.select(
        "doc_id", "signature", explode(lit(list(range(minhash.bands)))).alias("band")
    ).select("doc_id", bucket.alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("population")
    )
    shared_buckets = materialize_table(
        buckets.filter(col("population") > 1), "shared-buckets"
    )
    return skew_join(banded, shared_buckets, "bucket", spread_by=["doc_id"])


def _shingle_sets(
    texts: DataFrame, members: DataFrame, expected_count: int, minhash: MinHash
) -> DataFrame:
    """Compute the bucket members' full shingle sets. A Bloom filter avoids shuffling the texts."""
    bloom_filter = build_bloom_filter(
        members.select(xxhash64("doc_id")).distinct(), 4 * expected_count
    )
    keyed = texts.withColumn("key", xxhash64("doc_id"))
    sets = keyed.mapInArrow(
        partial(_compute_filtered_sets, minhash, bloom_filter), _SHINGLE_SET_SCHEMA
    )
    return sets.dropDuplicates(["doc_id", "digest"]).drop("digest")


def _join_pair_sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join `table` to both sides of each pair, as the structs `of_one` and `of_other`."""
    rows = table.select("doc_id", struct("*"))
    # The join on `one` (the smaller id) is skewed: a bucket's first member can be in many pairs.
    with_other = pairs.join(rows.toDF("other", "of_other"), "other")
    lookup = rows.toDF("one", "of_one")
    profile = build_key_profile(pairs, "one")
    return skew_join(with_other, lookup, "one", spread_by=["other"], profile=profile)


def _candidates_with_bucket_first(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = (
        members.filter(col("first") != col("doc_id"))
        .select("first", "doc_id")
        .distinct()
    )
    with_sketches = _join_pair_sides(
        materialize_table(pairs.toDF("one", "other"), "pairs"), sketches
    )
    return with_sketches.mapInArrow(partial(_verify_sketches, minhash), _PAIR_SCHEMA)


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, minhash: MinHash
) -> tuple[DataFrame, tuple[int, int]]:
    """Return pairs whose full sets meet the Jaccard threshold, and (candidate, verified) counts."""
    pairs, num_candidates = materialize_with_total(pairs.distinct(), "proposed")
    if not num_candidates:
        return pairs, (0, 0)
    left = col("of_one.members")
    right = col("of_other.members")
    overlap = size(array_intersect(left, right)).cast("bigint")
    total_size = size(left).cast("bigint") + size(right)
    numerator, denominator = minhash.ratio
    edges = _join_pair_sides(pairs, sets).filter(
        overlap * (denominator + numerator) >= total_size * numerator
    )
    edges, num_verified = materialize_with_total(
        edges.select("one", "other").distinct(), "links"
    )
    return edges, (num_candidates, num_verified)


def _split_unresolved_buckets(
    members: DataFrame, components: DataFrame, cell_size: int
) -> DataFrame:
    """Hash-partition buckets with multiple components into cells of about `cell_size` members.

    Members of a bucket's largest component need not be compared with each other, so they go in the
    last cells. All other members go in the first `loose` cells, out of `cells` in total.
    """
    labelled = members.join(components, "doc_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    labelled = materialize_table(labelled, "members")
    sizes = labelled.groupBy("bucket", "component").count()
    buckets = sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / cell_size).alias("loose"),
        ceil(F.max("count") / cell_size).alias("joined"),
    )
    unresolved = materialize_table(buckets.filter(col("loose") > 0), "open-buckets")
    member_hash = xxhash64("doc_id", "bucket")
    cell = when(
        col("component") == col("largest"), col("loose") + pmod(member_hash, "joined")
    ).otherwise(pmod(member_hash, "loose"))
    return skew_join(labelled, unresolved, "bucket", spread_by=["doc_id"]).select(
        "bucket",
        "doc_id",
        "component",
        cell.alias("cell"),
        "loose",
        (col("loose") + col("joined")).alias("cells"),
    )


def _candidates_in_tiles(
    cells: DataFrame, sketches: DataFrame, minhash: MinHash, spanning_only: bool
) -> DataFrame:
    """Find candidates per tile: a `loose` cell paired with itself or a later cell in its bucket."""
    num_partners = when(col("cell") < col("loose"), col("cells")).otherwise(
        col("loose")
    )
    tiles = (
        cells.join(sketches, "doc_id")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("cell", "partner"), "high": greatest("cell", "partner")}
        )
    )
    generate_pairs = partial(_generate_tile_candidates, minhash, spanning_only)
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: generate_pairs(tile), _PAIR_SCHEMA
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [
            (
                len(shingles),
                set_digest(shingles),
                minhash.signature(shingles),
                parity_bitmap(shingles),
            )
            for shingles in minhash.sets(batch["text"])
        ]
        columns = [batch["doc_id"], *map(pa.array, zip(*sketches))]
        yield pa.record_batch(
            columns, names=["doc_id", "size", "digest", "signature", "parity"]
        )


def _compute_filtered_sets(
    minhash: MinHash, wanted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(might_contain(wanted.value, batch["key"].to_numpy()))
        for chunk in iter_chunks(batch["text"]):
            sets = list(minhash.sets(batch["text"][chunk]))
            offsets = lengths_to_offsets(list(map(len, sets)))
            hashes = np.concatenate(sets).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "digest": list(map(set_digest, sets)),
                    "members": pa.ListArray.from_arrays(offsets, hashes),
                }
            )


def _decode_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), SIGNATURE_TYPE).reshape(
        len(column), -1
    )


def _verify_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch["of_one"].field, batch["of_other"].field
        agreement = (
            _decode_signatures(left("signature"))
            == _decode_signatures(right("signature"))
        ).sum(axis=1)
        distances = [
            hamming_distance(
                *(fold_bitmap(parity, min(map(len, bitmaps))) for parity in bitmaps)
            )
            for bitmaps in zip(left("parity").to_pylist(), right("parity").to_pylist())
        ]
        sizes = left("size").to_numpy(), right("size").to_numpy()
        yield batch.select(["one", "other"]).filter(
            minhash.may_link(agreement, distances, *sizes)
        )


def _generate_tile_candidates(
    minhash: MinHash, spanning_only: bool, tile: pa.Table
) -> pa.Table:
    """Return cross-component pairs that pass the sketch filter, or a spanning forest of them."""
    tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    ids, sizes, cells = (tile[name].to_numpy() for name in ("doc_id", "size", "cell"))
    labels = tile["component"].to_numpy().copy()
    signatures = _decode_signatures(tile["signature"])
    parities = tile["parity"].to_pylist()
    within_cell = tile["low"][0] == tile["high"][0]
    pairs = [np.empty((0, 2), np.int64)]
    bitmaps = np.empty((0, 0))
    bitmap_offset = 0
    for row in range(len(ids) - 1):
        eligible = (labels != labels[row]) & (within_cell | (cells != cells[row]))
        candidates = np.flatnonzero(eligible[row:]) + row
        if not len(candidates):
            continue
        # Rows are sorted by size, so every later bitmap can be folded to this row's bitmap size.
        if bitmaps.shape[1] * 8 != len(parities[row]):
            bitmaps = np.stack(
                [fold_bitmap(parity, len(parities[row])) for parity in parities[row:]]
            )
            bitmap_offset = row
        distances = hamming_distance(
            bitmaps[row - bitmap_offset], bitmaps[candidates - bitmap_offset]
        )
        agreement = (signatures[candidates] == signatures[row]).sum(axis=1)
        distance_order = np.argsort(distances, kind="stable")
        passes_filter = minhash.may_link(
            agreement, distances, sizes[row], sizes[candidates]
        )
        candidates = candidates[distance_order][passes_filter[distance_order]]
        if spanning_only and len(candidates):
            merged_labels, closest = np.unique(labels[candidates], return_index=True)
            candidates = candidates[closest]
            labels[np.isin(labels, merged_labels)] = labels[row]
        pairs.append(
            np.column_stack([np.full(len(candidates), ids[row]), ids[candidates]])
        )
    pairs = np.concatenate(pairs)
    return pa.table({"one": pairs.min(axis=1), "other": pairs.max(axis=1)})
