"""All addresses and numbers in this file are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import queries
from barlake.llm.pii import detect_pii, fit_tagger, planted_examples, redact_pii
from barlake.llm.pii_examples import labelled_passage
from barlake.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from barlake.llm.pii_tagger import WINDOW_STRIDE, train_tagger
from tests.llm.corpus import documents, make_edge_case_rows, make_text


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(card_digits: list[int]) -> bool:
    weighted = (
        str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(card_digits))
    )
    return sum(digits("".join(weighted))) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_PII_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


REFERENCE_PII_RULES = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and passes_luhn(digits(text)),
    ),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
)
TEXT_FRAGMENTS = [
    *"@.+- (a_0é",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "4111 1111 1111 1111",
    "+1 555",
    "0100",
]


@pytest.fixture(scope="module")
def tagger(spark):
    corpus = documents(
        spark, [(n, make_text(n, 200)) for n in range(300)] + make_edge_case_rows()
    )
    return fit_tagger(planted_examples(corpus))


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_luhn_validation_and_adversarial_inputs():
    cards = "4111-1111-1111-1111, 4111-1111-1111-1112"
    assert find_pattern_spans(cards) == [(0, PII_KINDS.index("card"), 19)]
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1.1",
        "@" * 300_000,
        "+1" * 100_000,
    ):
        assert find_pattern_spans(text) == []


def test_tagger_detects_held_out_spans_and_ignores_clean_text(tagger):
    examples = [labelled_passage(make_text(n, 100), n) for n in range(10_000, 10_300)]
    predicted = tagger.spans([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predicted, examples)
    )
    assert true_positives >= 0.95 * sum(map(len, predicted))
    assert true_positives >= 0.95 * sum(len(expected) for _, expected in examples)
    assert not any(tagger.spans([make_text(n, 500) for n in range(500, 600)]))


def test_spans_are_not_split_at_window_boundaries(tagger):
    starts = range(WINDOW_STRIDE - 30, WINDOW_STRIDE + 5)
    email = "ada [at] example [dot] org"
    texts = [f"{make_text(3, 90)[: start - 1]} {email} and so on" for start in starts]
    assert tagger.spans(texts) == [[(start, 0, start + len(email))] for start in starts]


def test_detects_and_redacts_pii(spark, tagger):
    text = "😀 write to ada@example.org or call (202) 555-0147 from 192.0.2.17 today"
    docs = documents(spark, [(1, text), *make_edge_case_rows()])
    pii_row, *edge_case_rows = detect_pii(docs, tagger).collect()
    assert [tuple(span) for span in pii_row.spans] == [
        ("email", 11, 26, True),
        ("phone", 35, 49, False),
        ("ip", 55, 65, True),
    ]
    assert [row.spans for row in edge_case_rows] == [[]] * len(make_edge_case_rows())
    assert [row.text for row in redact_pii(docs, tagger).collect()] == [
        "😀 write to [EMAIL] or call [PHONE] from [IP] today",
        *(text for _, text in make_edge_case_rows()),
    ]


def test_tagger_ignores_non_pii_numbers(tagger):
    non_pii = [
        "at 1717171717171 ms",
        "ISBN 978-3-16-148410-0 is",
        "pi is 3.14159265358979 or so",
    ]
    phone = Span(5, PII_KINDS.index("phone"), 18)
    assert tagger.spans([*non_pii, "call 020 7946 0958 now"]) == [[], [], [], [phone]]


def test_tagger_learns_short_spans():
    examples = [
        (f"ask for #{n:04} {make_text(n, 9)}", [Span(8, 3, 13)]) for n in range(100)
    ]
    assert train_tagger(examples, steps=120).spans(["ask for #7777 today"]) == [
        [Span(8, 3, 13)]
    ]


def test_query_counts_and_hashes_match_reference_spans(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    actual = queries.personal_data(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id] or "")
        serialized = [f"{PII_KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == "".join(serialized).count(kind) for kind in PII_KINDS
        )
        assert set(serialized) <= set(row.spans.split(","))
