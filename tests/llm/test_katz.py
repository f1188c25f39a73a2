import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col

from barlake.llm.katz import (
    fit_and_score,
    fit_katz,
    good_turing_discounts,
    load_katz,
    score_texts,
)
from barlake.llm.sharded import ShardingConfig, partition_by_route
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, tokenize_words

START = "< start>"
END = "< end>"
UNKNOWN = "< unknown>"


def reference_discount(count_freqs: list[int], count: int) -> float:
    """Return the Katz discount to subtract from a count, given the n-gram counts of counts."""
    if not 1 <= count <= 5:
        return 0
    if not count_freqs[count] or 6 * count_freqs[6] >= count_freqs[1]:
        return 0.5
    correction = 6 * count_freqs[6] / count_freqs[1]
    adjusted = (
        (count + 1) * count_freqs[count + 1] / count_freqs[count] - count * correction
    ) / (1 - correction)
    return count - adjusted if 0 < adjusted < count else 0.5


def make_random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(60)))
        for _ in range(150)
    ]


class ReferenceKatz:
    """Reference Katz model that computes backoff weights by summing over the full vocabulary."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers: dict[tuple, Counter] = {}
        for text in texts:
            for history, word in self.events(text):
                for length in range(order):
                    self.followers.setdefault(history[order - 1 - length :], Counter())[
                        word
                    ] += 1
        self.words = self.followers[()]
        count_freqs = Counter(
            (len(c), n) for c, counts in self.followers.items() for n in counts.values()
        )
        freqs_by_order = [[count_freqs[k, n] for n in range(8)] for k in range(order)]
        self.losses = [
            [reference_discount(freqs, n) for n in range(7)] for freqs in freqs_by_order
        ]
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + tokenize_words(text) + [END]
        ends = range(self.order - 1, len(tokens))
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end]) for end in ends
        ]

    def distribution(self, context: tuple) -> dict[str, float]:
        lower_order = self.distribution(context[1:]) if context else {UNKNOWN: 1.0}
        if context not in self.followers:
            return lower_order
        counts = self.followers[context]
        discounted = {
            w: n - self.losses[len(context)][min(n, 6)] for w, n in counts.items()
        }
        total = counts.total() + (min(counts.values()) > 5)
        unseen = {
            word: prob for word, prob in lower_order.items() if word not in counts
        }
        backoff = (1 - sum(discounted.values()) / total) / sum(unseen.values())
        return {w: n / total for w, n in discounted.items()} | {
            w: backoff * p for w, p in unseen.items()
        }

    def scores(self, text: str | None) -> tuple:
        ngrams, vocab = self.events(text), self.words
        denominator = vocab.total() + len(vocab) + 1
        add_one_score = sum(
            math.log10((vocab[word] + 1) / denominator) for _, word in ngrams
        )
        score = sum(
            math.log10(self.distribution(h)[w if vocab[w] else UNKNOWN])
            for h, w in ngrams
        )
        return (
            len(ngrams),
            sum(vocab[word] > 0 for _, word in ngrams),
            add_one_score,
            score,
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, folder, order):
    texts = make_random_texts(order)
    # "hong" is only ever followed by "kong", so its context has no low counts to discount.
    train_texts = [*texts[:120], *["hong kong"] * 9, None, ""]
    rows = list(enumerate([*texts, "hong w1 hong kong"])) + make_edge_case_rows()
    reference = ReferenceKatz(train_texts, order)

    fit_katz(
        documents(spark, list(enumerate(train_texts))),
        folder("lm"),
        order,
        block_bytes=3000,
    )
    actual = score_texts(
        documents(spark, rows), load_katz(spark, folder("lm")), block_bytes=5000
    )
    assert_rows(actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows])
    assert all(
        math.isclose(sum(reference.distribution(c).values()), 1)
        for c in reference.followers
    )


@pytest.mark.parametrize("fan_out, relays", [(6, 1), (3, 2)])
def test_relay_routing_preserves_scores(spark, folder, fan_out, relays):
    rows = [*enumerate(make_random_texts(0)), (None, "w1 w2"), (7, None), (7, None)]
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is None or doc_id % 5], 2
    )
    sharding = ShardingConfig(300, fan_out)
    held_out = col("doc_id") % 5 == 0
    model, actual = fit_and_score(
        documents(spark, rows), held_out, folder("lm"), 2, 900, sharding
    )

    route = sharding.route(model.summary.shards, 2 * model.summary.tokens)
    assert route.relays == relays and route.lanes > 1
    assert_rows(actual, [(doc_id, *reference.scores(text)) for doc_id, text in rows])


@pytest.mark.parametrize("shards", [8, 4_000, 150_000, 15_000_000, 1_000_000_000])
def test_per_task_shuffle_size_stays_bounded_as_corpus_grows(shards):
    sharding = ShardingConfig()
    total_keys = shards * ShardingConfig().keys_per_shard
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64))
    route = sharding.route(shards, total_keys)
    rows = partition_by_route(keys, route, sender=0)
    assert len(rows) <= sharding.fan_out
    assert total_keys / (len(rows) * route.lanes) <= 2 * sharding.keys_per_shard


def test_good_turing_discounts():
    count_freqs = [0, 1000, 300, 150, 90, 60, 40, 500]
    discounts = good_turing_discounts(count_freqs)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.24) / 0.76)
    # The total discounted count equals the number of singleton n-grams.
    assert discounts @ count_freqs[:7] == pytest.approx(1000)
    assert good_turing_discounts([0] * 8).tolist() == [0, 0.5, 0.5, 0.5, 0.5, 0.5, 0]
