"""Turn raw documents into a stored, tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
`labels` and `benchmark`. Every stage except the last preserves its input columns. See each
operator's docstring for how it handles nulls, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER NEW_STORE
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barlake.llm.decontamination import drop_contaminated
from barlake.llm.mixing import tempered_sample
from barlake.llm.near_dedup import drop_near_duplicates
from barlake.llm.quality import drop_low_quality, fit_quality_model
from barlake.llm.queries import EOS_TOKEN_ID, get_default_tokenizer_path
from barlake.llm.token_store import read_token_store, with_checksums, write_token_store
from barlake.session import get_or_create_session
from barlake.sources.tables import read_table
from barlake.storage.scratch import IterationState, new_scratch_path, scratch_scope

MIN_RETENTION_RATIO = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: float = MIN_RETENTION_RATIO
) -> DataFrame:
    """Sample a `keep` fraction of the tokens, upweighting small sources, languages and topics."""
    return tempered_sample(docs, keep=keep)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token store (to a scratch path by default) and list its entries with checksums."""
    target = target or new_scratch_path(spark, "token-store")
    write_token_store(docs, target, get_default_tokenizer_path(), EOS_TOKEN_ID)
    return with_checksums(read_token_store(spark, target))


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_ids", store_token_ids),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    keep: float = MIN_RETENTION_RATIO,
) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output.

    `keep` is the fraction of cleaned tokens sampled by the mixing stage. Each intermediate result
    is deleted once the next one has been materialized.

    Returns one row per stored document: `doc_id`, `start`, `n_tokens` and `ids_crc32`.
    """
    target = target or new_scratch_path(spark, "token-store")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope():
        docs, state = read_table(spark, sf_dir, "documents"), IterationState(
            spark, "documents"
        )
        for _, stage in filter_stages:
            options = {"keep": keep} if stage is mix_sources else {}
            docs, _ = state.store(stage(spark, docs, sf_dir, **options))
        return final_stage(spark, docs, sf_dir, target)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="new folder for the token store")
    parser.add_argument(
        "--keep",
        type=float,
        default=MIN_RETENTION_RATIO,
        help="share of tokens to draw",
    )
    arguments = parser.parse_args()
    written = run(
        get_or_create_session("corpus pipeline"),
        arguments.data,
        arguments.target,
        arguments.keep,
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
