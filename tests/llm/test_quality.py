import numpy as np
import pyarrow as pa

from barlake.llm.quality import fit_and_score, fit_quality_model, score_quality
from barlake.llm.text_statistics import compute_text_statistics
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose, make_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed: int) -> str:
    """Deliberately spoiled text, made up for the test."""
    words = prose(seed, 30 + seed)
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed % 3
    ]


def test_model_matches_formula_and_classifies_unseen_texts(spark):
    good = [make_text(n, 30 + n) for n in range(200)]
    bad = [make_low_quality_text(n) for n in range(200)]
    train_rows = list(enumerate(good[::2] + bad[::2]))
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in train_rows]
    # Minority-vote, tied, null and unknown labels must not affect the fit.
    labels += [
        (0, 1),
        (0, 0),
        (9001, 0),
        (9001, 1),
        (9002, None),
        (9003, 7),
        (None, 1),
        (-5, 0),
    ]
    docs = documents(spark, train_rows + make_edge_case_rows())
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), pooling=0, shrinkage=0
    )

    features = compute_text_statistics(pa.array([text for _, text in train_rows]))
    features_with_prior = np.vstack([features[:100], features.mean(axis=0)])
    prior_cov = np.diag(np.maximum(features.var(axis=0), 1e-3))
    covariance = np.cov(features_with_prior.T, bias=True) + prior_cov / 101
    assert np.allclose(model.good.mean, features_with_prior.mean(axis=0))
    assert np.allclose(
        model.good.whitening.T @ model.good.whitening, np.linalg.inv(covariance)
    )

    test_rows = list(enumerate(good[1::2] + bad[1::2])) + make_edge_case_rows()
    scored = score_quality(documents(spark, test_rows), model).collect()
    assert len(scored) == len(test_rows) and all(0 <= row.score <= 1 for row in scored)
    assert sum(row.predicted == (row.doc_id < 100) for row in scored[:200]) >= 197


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    scored = score_quality(
        docs, fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert {(row.score, row.predicted, row.digest) for row in scored.collect()} == {
        (0.5, 1, "mine")
    }


def test_scores_match_reference_gaussian_posteriors(spark):
    texts = [make_text(n, 5 + n) for n in range(90)]
    labels = np.arange(len(texts)) % 3 == 0
    labels_df = spark.createDataFrame(list(enumerate(map(int, labels))), LABELS_SCHEMA)
    model = fit_quality_model(
        documents(spark, list(enumerate(texts))), labels_df, 0.3, 0.2
    )

    features = compute_text_statistics(pa.array(texts))
    prior_cov = np.diag(np.maximum(features.var(axis=0), 1e-3))
    class_features = [
        np.vstack([features[labels == label], features.mean(axis=0)])
        for label in (0, 1)
    ]
    scatter_matrices = [
        np.cov(rows.T, bias=True) * len(rows) + prior_cov for rows in class_features
    ]
    densities = []
    for rows, scatter in zip(class_features, scatter_matrices):
        blended_cov = 0.7 * scatter / len(rows) + 0.3 * sum(scatter_matrices) / (
            len(texts) + 2
        )
        covariance = 0.8 * blended_cov + 0.2 * prior_cov
        centered = features - rows.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            len(rows) * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert np.allclose(model.scores(pa.array(texts)), densities[1] / sum(densities))


def test_scores_from_stored_features_match_scores_from_text(spark):
    texts = [make_low_quality_text(n) if n % 2 else make_text(n, 40) for n in range(40)]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(30)], LABELS_SCHEMA)
    model, scores = fit_and_score(docs, labels)
    assert_rows(scores, score_quality(docs, model).select(*scores.columns))
    assert np.allclose(
        model.good.whitening, fit_quality_model(docs, labels).good.whitening
    )
