import random

import numpy as np
import pytest

from barlake.llm.mixing import with_tokens_and_topic
from barlake.llm.topics import fit_topics
from tests.llm.corpus import documents, make_edge_case_rows

NUM_TOPICS = 4


def get_topic_id(doc_id: int) -> int:
    """Return the ground-truth topic, skewed so that most documents belong to topic 0."""
    return max(0, doc_id % 8 - 4)


def make_topic_documents(doc_ids: range) -> list[tuple[int, str]]:
    """Generate documents where two thirds of words, including the most frequent, have no topic."""

    def generate_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        common_words = [f"common{int(rng.paretovariate(1))}" for _ in range(80)]
        topic_words = [
            f"subject{get_topic_id(doc_id)}-{rng.randrange(200)}" for _ in range(40)
        ]
        return " ".join(rng.sample(common_words + topic_words, 120))

    return [(doc_id, generate_text(doc_id)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, make_topic_documents(range(600)) + [(1, None), (2, ""), (None, "a b")]
    )


@pytest.fixture(scope="module")
def topics(corpus):
    return fit_topics(corpus, NUM_TOPICS, seed_documents=200)


def test_held_out_documents_cluster_by_true_topic(spark, topics):
    held_out = documents(spark, make_topic_documents(range(1000, 1200)))
    predictions = with_tokens_and_topic(held_out, topics).collect()
    pairs = {(get_topic_id(row.doc_id), row.topic) for row in predictions}
    assert len(pairs) == len({topic for _, topic in pairs}) == NUM_TOPICS


def test_topics_are_independent_of_partitioning(corpus, topics):
    refitted = fit_topics(corpus.repartition(3), NUM_TOPICS, seed_documents=200)
    assert np.array_equal(refitted.affinities, topics.affinities)


def test_topic_is_null_only_when_no_word_meets_min_length(spark, topics):
    for row in with_tokens_and_topic(
        documents(spark, make_edge_case_rows()), topics
    ).collect():
        has_terms = any(len(word) >= 5 for word in (row.text or "").encode().split())
        assert (row.topic is not None) == has_terms


def test_empty_corpus_has_single_topic(spark):
    assert len(fit_topics(documents(spark, [])).affinities) == 1
