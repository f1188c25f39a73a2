import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from barlake.llm import queries
from barlake.llm.hamming import find_near_pairs, plan_segments, spanning_edges
from barlake.llm.simhash import (
    SimHashConfig,
    drop_simhash_duplicates,
    find_simhash_duplicates,
)
from tests.compare import assert_rows
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, prose, make_text


def make_near_duplicates(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate a chain of one-word edits so distant texts are connected transitively."""
    rng = random.Random(seed)
    words = prose(seed, n_words)
    texts = []
    for i in range(n_texts):
        words[rng.randrange(n_words)] = f"changed{i}"
        texts.append(" ".join(words))
    return texts


def clustered_codes(seed: int) -> np.ndarray:
    rng, fingerprints = random.Random(seed), set()
    for center in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(150):
            flipped_bits = rng.sample(range(64), rng.randint(0, 4))
            fingerprints.add(center ^ sum(1 << bit for bit in flipped_bits))
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize(
    ("distance", "count"), [(0, 2), (3, 2), (4, 2), (5, 2), (4, 3), (2, 5)]
)
def test_segment_search_finds_exactly_the_pairs_within_hamming_distance(
    distance, count
):
    fingerprints = clustered_codes(distance)
    actual = {
        pair
        for segment in plan_segments(distance, count)
        for left, right in find_near_pairs(
            fingerprints, fingerprints, segment, distance
        )
        for pair in zip(left.tolist(), right.tolist())
    }
    indexed = list(enumerate(fingerprints.tolist()))
    expected = {
        (i, j)
        for i, a in indexed
        for j, b in indexed
        if (a ^ b).bit_count() <= distance
    }
    assert actual == expected


def test_dense_cluster_reduces_to_spanning_tree():
    fingerprints = np.arange(2048, dtype=np.uint64)
    src, dst = spanning_edges(fingerprints, fingerprints, plan_segments(4, 2)[0], 4)
    assert len(src) == len(fingerprints) - 1 and set(dst.tolist()) == {0}


@pytest.mark.parametrize(("segments", "cell_size"), [(2, 1 << 16), (2, 6), (3, 20)])
def test_clusters_match_brute_force(spark, no_broadcasts, segments, cell_size):
    texts = [
        *make_near_duplicates(1, 120, 1500),
        *make_near_duplicates(2, 60, 250),
        *[make_text(3, 40)] * 30,
    ]
    texts += [make_text(seed, seed % 9) for seed in range(10, 60)]
    texts += [
        "One  two\tTHREE\r\nfour five",
        " one two three four\x0bfive ",
        "É b",
        "é b",
    ]
    texts += ["a " * 600]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        *make_edge_case_rows(),
        (7, "another text under an id that is taken"),
    ]
    actual = find_simhash_duplicates(
        documents(spark, rows), SimHashConfig(4, 4, segments), cell_size
    )
    expected = plain.simhash_rows(rows, width=4, distance=4)
    assert_rows(actual, expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 50


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    text = make_text(1, 3000)
    docs = documents(
        spark, [(3, text), (2, f"{text} more"), (1, make_text(2, 50)), (None, text)]
    )
    deduplicated = drop_simhash_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), [(1,), (2,), (None,)])


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    rows = list(zip(*docs.to_pydict().values()))
    assert_rows(
        queries.simhash_groups(spark, sample_dir), plain.simhash_rows(rows, 4, 4)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_duplicates(documents(spark, [])).collect() == []
