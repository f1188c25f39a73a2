"""Queries that run each corpus operator on a data directory's full tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    substring_index,
    transform,
    when,
)

from barlake.llm import html_extraction, katz, mixing, pii, quality, token_store, warc
from barlake.llm.decontamination import mark_contaminated
from barlake.llm.exact_dedup import mark_exact_duplicates
from barlake.llm.minhash import MinHash
from barlake.llm.near_dedup import near_duplicates
from barlake.llm.pii_patterns import PII_KINDS
from barlake.llm.simhash import SimHashConfig, find_simhash_duplicates
from barlake.sources.tables import read_table
from barlake.storage.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def get_default_tokenizer_path() -> str:
    """Return the path of the production tokenizer file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all documents as Huffman-coded token ids and read back their locations and checksums."""
    path = new_scratch_path(spark, "token-store")
    token_store.write_token_store(
        _read_documents(spark, sf_dir), path, get_default_tokenizer_path(), EOS_TOKEN_ID
    )
    return token_store.with_checksums(token_store.read_token_store(spark, path))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 over five-word shingles."""
    return near_duplicates(_read_documents(spark, sf_dir), MinHash(threshold=0.85))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its group at Hamming distance 4."""
    return find_simhash_duplicates(
        _read_documents(spark, sf_dir), SimHashConfig(width=4, distance=4)
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the matching item."""
    return mark_contaminated(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(_read_documents(spark, sf_dir), columns=["doc_id"])


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, along with counts and a digest of its regex matches."""
    docs = _read_documents(spark, sf_dir)
    detections = pii.detect_pii(docs, pii.fit_tagger(pii.planted_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_added"),
    )


def raked_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it was sampled.

    The sample targets half of the tokens and upweights small sources.
    """
    docs = read_table(spark, sf_dir, "documents")
    columns = ("doc_id", *mixing.DIMENSIONS, "n_tokens", "probability", "kept")
    profiled = mixing.with_tokens_and_topic(docs)
    return mixing.mark_sample(profiled, mixing.fit_tempered_mixture(profiled)).select(
        *columns
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=7)
    model, scores = katz.fit_and_score(docs, held_out, new_scratch_path(spark, "katz"))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 4/5 of the labels."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    _, scored = quality.fit_and_score(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_table(spark, sf_dir, "pages")
    labeller = html_extraction.fit_labeller(html_extraction.self_labelled_pages(pages))
    texts = html_extraction.extract_main_text(pages, labeller)
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    path = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, sf_dir, "pages"), path)
    columns = (
        "record_type",
        "record_id",
        "refers_to",
        "payload_digest",
        "http_headers",
        "payload",
    )
    records = warc.read_warc(
        spark, path, columns, "record_type IN ('response', 'revisit')"
    )
    # Size and digest come from the payload for responses. Revisits have none, so use their headers.
    is_revisit = col("record_type") == "revisit"
    size = when(is_revisit, col("http_headers")["content-length"]).otherwise(
        length("payload")
    )
    header_digest = substring_index("payload_digest", ":", -1)
    return records.select(
        warc.parse_page_id(col("record_id")).alias("page_id"),
        size.cast("bigint").alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(warc.hex_to_base32(sha1("payload")))
        .alias("payload_digest"),
        "record_type",
        warc.parse_page_id(col("refers_to")).alias("refers_to"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC32 of `doc_id` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
