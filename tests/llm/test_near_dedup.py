import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm.minhash import MinHash, hamming_distance, fold_bitmap, parity_bitmap
from barlake.llm.near_dedup import near_duplicates
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose, tokenize_words


def get_shingles(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (i, len(get_shingles(text)), roots.get(i), roots.get(i) == i)
        for i, text in rows
    ]


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.random()}" if n in positions else word for n, word in enumerate(words)
    ]


def test_clusters_match_brute_force(spark, no_broadcasts):
    rng, base = random.Random(5), prose(1, 300)
    # A large cluster with similarities on both sides of the threshold, plus a chain of cumulative edits.
    texts = [replace_random_words(base, rng.randint(2, 6), rng) for _ in range(90)]
    texts += itertools.accumulate(
        range(12), lambda prev, _: replace_random_words(prev, 3, rng), initial=base
    )
    # Threshold boundary: sharing 85 of 100 shingles is a match, but 84 of 100 is not.
    words_a = [f"w{n}" for n in range(104)]
    words_b = [f"v{n}" for n in range(104)]
    texts += [
        words_a,
        words_a[:89],
        words_b,
        words_b[:88],
        ["Two", "words"],
        ["two\n", "WORDS"],
        ["two"],
    ]
    texts += [base] * 20
    rng.shuffle(texts)
    rows = [
        (n - 20, " ".join(words)) for n, words in enumerate(texts)
    ] + make_edge_case_rows()

    actual = near_duplicates(
        documents(spark, rows), MinHash(threshold=0.85), cell_size=16
    )
    assert_rows(actual, brute_force_near_duplicates(rows, 85))


def test_sketches_estimate_jaccard_and_lower_bound_symmetric_difference():
    rng = random.Random(1)
    base = prose(2, 900)
    minhash = MinHash()
    texts = [
        " ".join(replace_random_words(base, n_edits, rng)[: 900 - 9 * n_edits])
        for n_edits in range(60)
    ]
    original, *variants = minhash.sets(pa.array(texts))
    for variant in variants:
        overlap = len(np.intersect1d(original, variant))
        sig_a, sig_b = (
            np.frombuffer(minhash.signature(shingles), "<u2")
            for shingles in (original, variant)
        )
        assert (
            abs(
                (sig_a == sig_b).mean()
                - overlap / (len(original) + len(variant) - overlap)
            )
            < 0.15
        )
        size = len(parity_bitmap(variant))
        distance = hamming_distance(
            fold_bitmap(parity_bitmap(original), size),
            fold_bitmap(parity_bitmap(variant), size),
        )
        assert distance <= len(original) + len(variant) - 2 * overlap


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=85)
