import hashlib
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from barlake.llm import exact_dedup
from barlake.llm.bloom import MAX_BYTES, build_duplicate_filter, might_contain
from barlake.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_rows
from tests.llm.corpus import documents


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("bytes_and_bits", [(MAX_BYTES, 16), (16, 1)])
def test_keeps_longest_duplicate_regardless_of_bloom_saturation(
    spark, no_broadcasts, bytes_and_bits
):
    long_text = "é" * 300_000
    rows = [
        (1, "ab"),
        (3, "a\tb"),
        (2, "a b"),
        (None, "a\nb"),
        (4, "a b"),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, " \x0b"),
        (8, long_text),
        (8, long_text),
        *((n, f"text {n}") for n in range(10, 200)),
    ]
    marked_df = mark_exact_duplicates(documents(spark, rows), *bytes_and_bits)
    assert_rows(
        marked_df.select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256", "digest"
        ),
        [
            (*row, "mine")
            for row in [
                *(
                    (doc_id, 2, 4, doc_id == 2, digest("ab"))
                    for doc_id in (1, 2, 3, None)
                ),
                (4, 4, 1, True, digest("a b")),
                *((doc_id, 7, 3, doc_id == 7, digest("")) for doc_id in (5, 6, 7)),
                *((8, 8, 2, is_kept, digest(long_text)) for is_kept in (True, False)),
                *((n, n, 1, True, digest(f"text{n}")) for n in range(10, 200)),
            ]
        ],
    )


def test_drop_exact_duplicates_preserves_columns(spark):
    docs = documents(spark, [(1, "a b"), (2, "ab"), (3, "c")])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df, docs.filter("doc_id != 2"))


def test_bloom_filter_contains_all_duplicates_with_few_false_positives(spark):
    hashes = spark.range(0, 22_000, numPartitions=3).select(
        xxhash64(col("id") % 20_000)
    )
    values, counts = np.unique(
        hashes.toArrow().column(0).to_numpy(), return_counts=True
    )
    is_candidate = might_contain(build_duplicate_filter(hashes, 22_000).value, values)
    assert is_candidate[counts > 1].all() and is_candidate[counts == 1].mean() < 0.02


def test_shuffles_few_unique_rows_when_single_bloom_filter_would_saturate(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "string(id) AS text")
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    original_decide_groups = exact_dedup._decide_groups
    candidate_counts = []

    def count_candidates(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_decide_groups(candidates_df)

    with patch.object(exact_dedup, "_decide_groups", count_candidates):
        marked_df = mark_exact_duplicates(
            docs.mapInArrow(count_reads, docs.schema), 20_000
        )
    assert marked_df.filter("kept").count() == 30_000
    assert len(candidate_counts) == 3 and sum(candidate_counts) < 300
    # The input is scanned twice: once to count the rows and once to hash them.
    assert rows_read.value == 2 * 30_000
