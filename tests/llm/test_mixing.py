import numpy as np
import pytest
from pyspark.sql.functions import lit

from barlake.llm import mixing
from barlake.llm.mixing import (
    MAX_IN_MEMORY_ROWS,
    attainable_targets,
    fit_mixture,
    fit_tempered_mixture,
    mark_sample,
    tempered_sample,
    tempered_targets,
    token_cells,
    with_tokens_and_topic,
)
from barlake.llm.wide_raking import Block, rake_narrow
from tests.llm.corpus import documents, make_edge_case_rows, tokenize_words

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"0": 0.2, "1": 0.3, "2": 0.5},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus skewed toward one source, with correlated source and language."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 97 = 0, 'xx', IF(id % 7 < 2 + id % 10 / 3, 'de', 'en')) AS lang",
        "id % 3 AS topic",
        "50 + id % 101 AS n_tokens",
        "'mine' AS draw",
    )


def test_sample_matches_all_target_marginals(corpus):
    mixture = fit_mixture(token_cells(corpus), TARGETS, keep=0.25)
    marked = mark_sample(corpus, mixture).toPandas().fillna({"source": "none"})
    budget = 0.25 * marked.n_tokens.sum()
    for dimension, shares in TARGETS.items():
        for value, share in shares.items():
            rows = marked[marked[dimension].astype(str) == (value or "none")]
            expected = budget * share / sum(shares.values())
            assert (rows.n_tokens * rows.probability).sum() == pytest.approx(
                expected, rel=1e-6
            )
            assert rows.n_tokens[rows.kept].sum() == pytest.approx(expected, rel=0.08)
    assert not marked.kept[marked.lang == "xx"].any()

    resampled = mark_sample(corpus.repartition(5), mixture).where("kept").toPandas()
    assert set(resampled.doc_id) == set(marked.doc_id[marked.kept])


@pytest.mark.parametrize("in_memory_rows", [MAX_IN_MEMORY_ROWS, 0])
def test_stratum_with_too_few_tokens_is_fully_sampled(corpus, in_memory_rows):
    cells = token_cells(corpus, ["source"])
    targets = {"source": {"web": 1, "books": 9, "absent": 5}}
    mixture = fit_mixture(cells, targets, keep=0.5, in_memory_rows=in_memory_rows)
    expected = {"web": 0.6, "books": 0.4, "absent": 0, None: 0}
    assert mixture.attained["source"] == pytest.approx(expected, abs=0.002)

    tempered = dict(tempered_targets(cells, power=0.5)["source"].collect())
    assert tempered["web"] / tempered["books"] == pytest.approx(
        (7 / 2) ** 0.5, rel=0.01
    )
    assert tempered["web"] / tempered[None] == pytest.approx(7**0.5, rel=0.01)


def test_high_cardinality_sources_meet_their_targets(spark, no_broadcasts):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat('site', id) END AS source",
        "'en' AS lang",
        "0 AS topic",
        "IF(id < 500, 100, 400) AS n_tokens",
    )
    marked = mark_sample(docs, fit_tempered_mixture(docs)).orderBy("doc_id").toPandas()
    # Half of 250,000 tokens, weighted 10:20, gives 83.3 per small source and 166.7 per large one.
    assert list(marked.probability) == pytest.approx([5 / 6] * 500 + [5 / 12] * 500)


def test_distributed_raking_matches_in_memory_raking(spark):
    docs = spark.range(3000).selectExpr(
        "nullif(id % 301, 0) AS source",
        "CASE WHEN id % 89 = 0 THEN 'xx' WHEN id % 3 = 0 THEN 'de' ELSE 'en' END AS lang",
        "100 + id % 301 AS n_tokens",
    )
    cells = token_cells(docs, ["source", "lang"])
    targets = {**tempered_targets(cells), "lang": {"en": 3, "de": 2, "absent": 1}}
    in_memory = fit_mixture(cells, targets, keep=0.2)
    distributed = fit_mixture(cells, targets, keep=0.2, in_memory_rows=0)
    assert len(distributed.attained["source"]) == 301
    for dimension in targets:
        assert distributed.log_factors[dimension] == pytest.approx(
            in_memory.log_factors[dimension], abs=1e-7
        )
        assert distributed.attained[dimension] == pytest.approx(
            in_memory.attained[dimension]
        )


def test_join_based_raking_matches_scan_based_raking(corpus, monkeypatch):
    cells = token_cells(corpus, ["source", "topic"])
    targets = {dimension: TARGETS[dimension] for dimension in ("source", "topic")}

    def compute_probabilities():
        mixture = fit_mixture(cells, targets, keep=0.1, in_memory_rows=0)
        marked = mark_sample(cells.withColumn("doc_id", lit(0)), mixture)
        return {(row.source, row.topic): row.probability for row in marked.collect()}

    scan_probabilities = compute_probabilities()
    monkeypatch.setattr(mixing, "MAX_GROUPS", 0)
    assert compute_probabilities() == pytest.approx(scan_probabilities)


@pytest.mark.parametrize("level", [-3.0, -0.5])
def test_raking_converges_quickly_on_correlated_cells(level):
    """Each site is dominated by one language. The higher level caps many probabilities at 1."""
    rng = np.random.default_rng(0)
    sites, langs = np.indices((500, 4)).reshape(2, -1)
    tokens = rng.lognormal(5, 1, len(sites)) * np.where(langs == sites % 4, 200, 1)
    exponents = rng.normal(level, 0.5, 500)[sites] + np.linspace(-0.5, 0.5, 4)[langs]
    expected = tokens * np.exp(np.minimum(exponents, 0))
    block = Block(np.bincount(sites, expected), sites, langs, tokens)
    sweep_calls = []

    def record_sweep(group_log_factors):
        sweep_calls.append(group_log_factors)
        return block.sweep(group_log_factors)

    previous_factors, final_factors = rake_narrow(
        record_sweep, np.arange(4)[None], np.bincount(langs, expected)
    )
    actual = block.sampled(
        block.exponents(final_factors, block.log_factors(previous_factors))
    )
    assert actual == pytest.approx(expected, rel=1e-5)
    assert len(sweep_calls) < 40


@pytest.mark.parametrize("in_memory_rows", [MAX_IN_MEMORY_ROWS, 0])
def test_empty_input_has_zero_residuals(corpus, in_memory_rows):
    mixture = fit_mixture(
        token_cells(corpus.limit(0)), TARGETS, in_memory_rows=in_memory_rows
    )
    assert mixture.residuals == dict.fromkeys(TARGETS, 0)


def test_token_counts_and_topics_handle_edge_cases(spark):
    rows = [(1, "the apple a pearl apple"), (2, "APPLE"), *make_edge_case_rows()]
    docs = documents(spark, rows).withColumn("n_tokens", lit("x"))
    actual = with_tokens_and_topic(docs).collect()
    assert [row.n_tokens for row in actual] == [
        len(tokenize_words(text)) for _, text in rows
    ]
    assert actual[0].topic == actual[1].topic is not None and actual[2].topic is None


def test_probabilities_match_iterative_proportional_fitting(spark):
    tokens = np.random.default_rng(0).integers(500, 1000, (4, 3))
    source_shares = np.array([0.1, 0.2, 0.3, 0.4])
    lang_shares = np.array([0.5, 0.3, 0.2])
    expected = tokens.astype(float)
    budget = 0.1 * tokens.sum()
    for _ in range(200):
        expected *= (budget * source_shares / expected.sum(axis=1))[:, None]
        expected *= budget * lang_shares / expected.sum(axis=0)

    rows = [(0, *cell, int(count)) for cell, count in np.ndenumerate(tokens)]
    docs = spark.createDataFrame(rows, "doc_id int, source int, lang int, n_tokens int")
    targets = {
        "source": dict(enumerate(source_shares)),
        "lang": dict(enumerate(lang_shares)),
    }
    mixture = fit_mixture(token_cells(docs, list(targets)), targets, keep=0.1)
    assert max(mixture.residuals.values()) < 1e-8
    for row in mark_sample(docs, mixture).collect():
        assert row.probability * row.n_tokens == pytest.approx(
            expected[row.source, row.lang]
        )


@pytest.mark.parametrize("in_memory_rows", [MAX_IN_MEMORY_ROWS, 0])
def test_reports_conflicting_targets(spark, caplog, in_memory_rows):
    docs = spark.range(100).selectExpr(
        "id source", "IF(id < 90, 'en', 'de') lang", "50 n_tokens"
    )
    cells = token_cells(docs, ["lang", "source"])
    mixture = fit_mixture(cells, tempered_targets(cells), 0.25, in_memory_rows)
    # The target for German is 25% of the sample, but the targets for its ten sources sum to 10%.
    assert mixture.residuals == pytest.approx({"lang": 0.15, "source": 0}, abs=1e-9)
    assert "cannot be met together" in caplog.text


def test_balances_user_supplied_topics(spark):
    docs = spark.range(2000).selectExpr(
        "id doc_id",
        "'same words' text",
        "'web' source",
        "NULL lang",
        "id % 10 = 0 AS Topic",
    )
    topic_counts = dict(
        tempered_sample(docs, power=0, keep=0.2).groupBy("Topic").count().collect()
    )
    assert topic_counts == pytest.approx({True: 200, False: 200}, rel=0.2)


def test_default_targets_are_met_for_monolingual_sources(spark, caplog):
    docs = spark.range(100).selectExpr(
        "id source",
        "IF(id < 90, 'en', 'de') lang",
        "id % 4 topic",
        "IF(id < 90, 400, 25) n_tokens",
    )
    mixture = fit_tempered_mixture(docs)
    # The German sources are fully sampled, contributing 250 of the 18,125 sampled tokens.
    assert mixture.attained["lang"]["de"] == pytest.approx(250 / 18_125)
    assert max(mixture.residuals.values()) < 1e-6 and not caplog.text


def test_attainable_targets_match_tempered_targets_for_independent_dimensions(spark):
    docs = spark.range(12).selectExpr(
        "id % 3 share", "id % 4 supply", "(1 + id % 3) * (5 + id % 4) n_tokens"
    )
    cells = token_cells(docs, ["share", "supply"])
    for dimension, targets_df in attainable_targets(cells, keep=0.1).items():
        actual, tempered = dict(targets_df.collect()), dict(
            tempered_targets(cells)[dimension].collect()
        )
        scale = sum(actual.values()) / sum(tempered.values())
        assert actual == pytest.approx(
            {value: share * scale for value, share in tempered.items()}
        )
