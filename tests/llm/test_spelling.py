"""Spelling variants against trying every edit. The misspelt words are made up for the tests."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import greatest, least, lit

from barlake.llm.spelling import (
    VariantRules,
    extract_words,
    find_one_edit_pairs,
    spelling_variants,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tests.llm.plain import generate_single_edits, variant_rows


def create_words_df(spark, words):
    df = spark.createDataFrame(list(zip(words)), "word string").coalesce(3)
    return df.select("*", *(lit("mine").alias(name) for name in ("n", "Form", "start")))


def get_word_pairs(spark, words, block_size=512):
    vocabulary = create_words_df(spark, words).withColumn("n", lit(1).cast("bigint"))
    pairs = find_one_edit_pairs(vocabulary, block_size)
    return pairs.select(least("word", "other"), greatest("word", "other"))


@pytest.mark.parametrize("block_size", [512, 3])
def test_finds_each_one_edit_pair_exactly_once(spark, no_broadcasts, block_size):
    rng = random.Random(block_size)
    alphabet = "abé😀"
    words = {
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product(alphabet, repeat=size)
    }
    words |= {"".join(rng.choices("ab", k=rng.randint(4, 11))) for _ in range(500)}
    # Add skew: a third of the words share a long common prefix.
    words |= {
        "ab" * 9 + "".join(rng.choices(alphabet, k=rng.randint(0, 5)))
        for _ in range(600)
    }
    matches = {
        word: generate_single_edits(word, set(alphabet)) & words for word in words
    }
    expected = [
        (word, other) for word in words for other in matches[word] if word < other
    ]
    assert_rows(get_word_pairs(spark, sorted(words), block_size), expected)


def test_long_words_are_compared_without_truncation(spark):
    long_word = "x" * 20_000
    words = [long_word, f"{long_word}x", f"{long_word[1:]}y", f"yy{long_word[2:]}"]
    assert_rows(
        get_word_pairs(spark, words), [(long_word, words[1]), (long_word, words[2])]
    )


def test_forms_tie_breaks_and_roots_match_known_values(spark):
    counts = {
        "letter": 125,
        "latter": 125,
        "litter": 25,
        "little": 5,
        "littler": 5,
        "titter": 6,
    }
    counts |= {"littlest": 4, "litre": 900, "alone": 9, "lonesome": 7}
    words = [word for word, n in counts.items() for _ in range(n)] + [None, ""] * 9
    assert_rows(
        spelling_variants(create_words_df(spark, words)),
        [
            ("letter", None, "letter", 125, 2, None),
            ("latter", None, "latter", 125, 2, None),
            ("litter", "latter", "latter", 25, 4, 125),
            ("littler", "litter", "latter", 5, 2, 25),
            ("little", None, "little", 5, 1, None),
            ("titter", None, "titter", 6, 1, None),
            ("lonesome", None, "lonesome", 7, 0, None),
        ],
    )


def test_variants_match_brute_force(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abÿ", [8, 2, 1], k=rng.randint(2, 8)))
        for _ in range(20_000)
    ]
    actual = spelling_variants(
        create_words_df(spark, words), VariantRules(3, 2, 3), block_size=16
    )
    expected = variant_rows(words, length=3, count=2, dominance=3)
    assert_rows(actual, expected)
    assert any(form and form != root for _, form, root, *_ in expected)


def test_extract_words_matches_greedily_and_lowercases_only_ascii(spark):
    docs = documents(
        spark, [(1, "ÉCOLE d'Été, x×y_zz9Āb"), *make_edge_case_rows()[:4], (None, "id")]
    )
    expected = [
        (1, "École"),
        (1, "Été"),
        (1, "x×y"),
        (1, "zz"),
        (9003, "one"),
        (None, "id"),
    ]
    assert_rows(extract_words(docs, min_length=2), expected)


def test_empty_input_returns_no_rows(spark):
    assert spelling_variants(extract_words(documents(spark, []))).collect() == []
