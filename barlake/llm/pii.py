"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Pattern matching detects the standard formats. A character-level tagger then scans every text in
full and adds spans that the patterns miss. The tagger is trained on the driver from a bounded
sample and applied on the executors without a shuffle.
"""

import bisect
import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barlake.llm.frames import (
    nest_rows,
    select_id_and_text,
    apply_arrow_udf,
    materialize_table,
    unnest_rows,
    uniform_sample,
    sanitize_text,
)
from barlake.llm.pii_examples import labelled_passage
from barlake.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from barlake.llm.pii_tagger import Tagger, train_tagger
from barlake.llm.words import iter_chunks

MAX_EXAMPLES = 4000
TRAINING_STEPS = 600

_SPANS_DDL = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", "string"),
            ("start", "int32"),
            ("end", "int32"),
            ("by_pattern", "bool"),
        ]
    )
)


def planted_examples(docs: DataFrame, count: int = MAX_EXAMPLES) -> DataFrame:
    """Generate `count` training rows of `text` and `spans` from an unlabelled corpus.

    Each row is a passage from one of at most `count` sampled documents, with synthetic PII injected.
    """
    sample = uniform_sample(select_id_and_text(docs), count, "doc_id", "text")
    examples = sample.coalesce(1).mapInArrow(
        partial(_generate_synthetic_examples, count), f"text string, spans {_SPANS_DDL}"
    )
    return materialize_table(examples, "planted-examples")


def fit_tagger(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger on at most `max_examples` rows of `text` and `spans`, collected to the driver.

    Each span has a `kind` and `start` and `end` offsets in code points. Null `spans` are treated as
    empty. Spans with an unknown kind or out-of-bounds offsets are ignored.
    """
    sample = uniform_sample(
        examples.select(sanitize_text(), "spans"), max_examples, "text"
    ).collect()
    labelled = [
        (text, _get_valid_spans(spans or [], len(text))) for text, spans in sample
    ]
    return train_tagger(labelled, steps if labelled else 0)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column of detected PII, with fields `kind`, `start`, `end` and `by_pattern`.

    Spans are sorted by start, then by `PII_KINDS` order, and offsets are in code points. All pattern
    matches are kept, and tagger spans are added only if they overlap no pattern match. Null or
    empty texts have no spans.
    """
    with_spans = nest_rows(
        docs,
        spans=apply_arrow_udf(
            partial(_build_span_array, tagger), _SPANS_DDL, sanitize_text()
        ),
    )
    return unnest_rows(with_spans, spans=col("spans"))


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. [EMAIL]. Nulls are preserved."""
    redacted = nest_rows(
        docs,
        text=apply_arrow_udf(partial(_redact_texts, tagger), "string", sanitize_text()),
    )
    return unnest_rows(redacted, text=when(col("row.text").isNotNull(), col("text")))


def _get_valid_spans(spans: list, text_length: int) -> list[Span]:
    non_null = (span for span in spans if span and None not in (span.start, span.end))
    valid = (
        span
        for span in non_null
        if span.kind in PII_KINDS and 0 <= span.start < span.end <= text_length
    )
    return [Span(span.start, PII_KINDS.index(span.kind), span.end) for span in valid]


def _generate_synthetic_examples(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    texts = [text for batch in batches for text in batch["text"].to_pylist()]
    examples = list(map(labelled_passage, itertools.cycle(texts), range(count)))
    spans = [
        [(PII_KINDS[s.kind], s.start, s.end, None) for s in labels]
        for _, labels in examples
    ]
    passages = pa.array([passage for passage, _ in examples], pa.string())
    yield pa.record_batch(
        {"text": passages, "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
    )


def _detect_spans(
    tagger: Tagger, texts: pa.Array
) -> Iterator[tuple[str, list[tuple[Span, bool]]]]:
    for chunk in iter_chunks(texts):
        decoded = texts[chunk].to_pylist()
        for text, predictions in zip(decoded, tagger.spans(decoded)):
            matches = find_pattern_spans(text)
            max_ends = [0, *itertools.accumulate((span.end for span in matches), max)]
            non_overlapping = [
                s
                for s in predictions
                if max_ends[bisect.bisect_left(matches, (s.end,))] <= s.start
            ]
            yield text, sorted(
                [*((s, True) for s in matches), *((s, False) for s in non_overlapping)]
            )


def _build_span_array(tagger: Tagger, texts: pa.Array) -> pa.Array:
    rows = [
        [
            (PII_KINDS[span.kind], span.start, span.end, by_pattern)
            for span, by_pattern in spans
        ]
        for _, spans in _detect_spans(tagger, texts)
    ]
    return pa.array(rows, _SPANS_ARROW_TYPE)


def _redact_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    results = []
    for text, spans in _detect_spans(tagger, texts):
        segments, cursor = [], 0
        for span, _ in spans:
            if span.start >= cursor:
                segments += (
                    text[cursor : span.start],
                    f"[{PII_KINDS[span.kind].upper()}]",
                )
            cursor = max(cursor, span.end)
        results.append("".join(segments) + text[cursor:])
    return pa.array(results, pa.string())
