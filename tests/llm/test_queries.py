"""Test the built-in queries and the pipeline on sample data, edge cases and empty input."""

import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barlake.llm import queries
from barlake.sqlfiles import load_query_sql
from tests.compare import assert_rows
from tests.llm import hard_pages
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_rows, prose, make_text

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
QUERIES_WITH_SQL = (
    queries.near_duplicate_groups,
    queries.exact_copies,
    queries.archived_pages,
)
QUERIES_WITHOUT_SQL = (
    queries.stored_token_ids,
    queries.simhash_groups,
    queries.benchmark_overlaps,
    queries.personal_data,
    queries.raked_mixture,
    queries.language_model_scores,
    queries.quality_scores,
    queries.main_texts,
)


def write_input_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [*columns.items(), *((extra, "string") for extra in CONFLICTING_COLUMNS)]
        )
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(load_query_sql(query))
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_input_tables(tmp_path)).collect() == []


def test_quality_model_accuracy_on_held_out_labels(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert (
        scores.held_out == [zlib.crc32(str(n).encode()) % 5 == 0 for n in scores.doc_id]
    ).all()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labelled = scores[scores.held_out].merge(labels)
    assert (labelled.predicted == labelled.quality).mean() >= 0.97


def test_language_model_beats_unigram_baseline_on_held_out_text(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    train = scores[~scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.score.sum() > 0.9 * held_out.base_score.sum()


def test_each_stage_keeps_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [
        (n, make_text(n, 80 + n), "en", "web" if n % 5 else None) for n in range(200)
    ]
    # Synthetic low-quality text.
    low_quality = [(300 + n, "### ".join(prose(n, 90)), None, "web") for n in range(30)]
    benchmark_text = make_text(999, 30)
    duplicates = [
        (400, clean[7][1], "en", "web"),
        (401, clean[8][1] + " more", "en", "web"),
    ]
    contaminated = [(500, f"{make_text(500, 60)} {benchmark_text}", "en", "web")]
    data_dir = write_input_tables(
        tmp_path,
        documents=clean
        + low_quality
        + duplicates
        + contaminated
        + make_edge_case_rows(),
        labels=[(n, 1) for n in range(0, 200, 2)]
        + [(n, 0) for n in range(300, 330, 2)],
        benchmark=[(1, benchmark_text), (None, None)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            {row.doc_id for row in docs.where("doc_id < 9000").collect()}
        )

    assert ids_by_stage[0] == {*range(200), 400, 401, 500}
    assert ids_by_stage[1] == {*range(200), 500}
    assert ids_by_stage[2] == set(range(200))
    assert ids_by_stage[3] < ids_by_stage[2] and ids_by_stage[4] == ids_by_stage[3]


def test_pipeline_stores_token_ids_for_requested_sample_fraction(spark, tmp_path):
    texts = {n: make_text(n, 50) for n in range(300)}
    data_dir = write_input_tables(
        tmp_path, documents=[(n, text, "en", "web") for n, text in texts.items()]
    )
    stored = (
        corpus_pipeline.run(spark, data_dir, keep=0.8)
        .select("doc_id", "ids_crc32")
        .collect()
    )
    assert 0.7 < len(stored) / len(texts) < 0.9
    assert dict(stored).items() <= token_id_checksums(texts).items()


def test_stores_token_ids_for_all_texts(spark, tmp_path):
    texts = dict(make_edge_case_rows()[:-1])
    stored = queries.stored_token_ids(
        spark, write_input_tables(tmp_path, documents=list(texts.items()))
    )
    assert dict(stored.select("doc_id", "ids_crc32").collect()) == token_id_checksums(
        texts
    )


def token_id_checksums(texts):
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    token_ids = (
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.values()
    )
    return dict(
        zip(texts, (zlib.crc32(np.array([*ids, 2], "<u4")) for ids in token_ids))
    )


def test_contamination_mixture_and_extraction_queries_on_small_dataset(spark, tmp_path):
    docs = [
        (n, make_text(n, 40), "en", "web" if n % 10 else "books") for n in range(400)
    ]
    pages = [(n, name, page) for n, (name, page) in enumerate(hard_pages.PAGES.items())]
    data_dir = write_input_tables(
        tmp_path, documents=docs, benchmark=[(1, docs[7][1])], pages=pages[:4]
    )
    contamination = queries.benchmark_overlaps(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert_rows(contamination, [(n, n == 7) for n in range(400)])
    probabilities = (
        queries.raked_mixture(spark, data_dir).groupBy("source").avg("probability")
    )
    assert dict(probabilities.collect()) == pytest.approx(
        {"books": 1, "web": 4 / 9}, rel=0.01
    )
    article = "\n".join(hard_pages.ARTICLE)
    expected = [(n, name, article, len(article)) for n, name, _ in pages[:4]]
    assert_rows(queries.main_texts(spark, data_dir), expected)
