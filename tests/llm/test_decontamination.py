import itertools
import random
import re

import pytest

from barlake.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_text

ITEM = [f"quiz{n}" for n in range(40)]
SHORT = "which river is longest in the land"
ANY_OVERLAP = SpacedSeeds(evidence=1)


def assert_marks(actual, expected):
    assert_rows(actual, [(*row, False) for row in expected])


def test_detects_overlaps_with_two_substitutions_at_any_position(spark, no_broadcasts):
    items = [
        (5, " ".join(ITEM)),
        (6, " ".join(ITEM)),
        (7, SHORT),
        (8, None),
        (9, "the of a"),
    ]
    texts, expected = [], []
    for n_substitutions in (2, 3):
        for positions in itertools.combinations(range(13), n_substitutions):
            passage = [
                "other" if n in positions else word for n, word in enumerate(ITEM[9:22])
            ]
            texts.append(f"{make_text(1, 20)} {' '.join(passage)} {make_text(2, 20)}")
            expected.append(
                (True, 2, 5, 11) if n_substitutions == 2 else (False, 0, None, 0)
            )
    special_cases = {
        f"{make_text(3, 50_000)} “{'”,\n'.join(ITEM).upper()}…": (True, 2, 5, 13),
        f"So: {SHORT}?": (True, 1, 7, 7),
        f"{SHORT} {' '.join(ITEM[:12])}": (True, 3, 5, 12),
        SHORT.replace("land", "world"): (True, 1, 7, 6),
        SHORT.replace("the land", "this world"): (False, 0, None, 0),
        # Matches must not span document boundaries.
        " ".join(ITEM[:8]): (False, 0, None, 0),
        " ".join(ITEM[8:16]): (False, 0, None, 0),
    }
    rows = list(enumerate([*texts, *special_cases])) + make_edge_case_rows()
    expected += [
        *special_cases.values(),
        *[(False, 0, None, 0)] * len(make_edge_case_rows()),
    ]
    # Long texts contain item 9's three stop words by chance.
    for n, (_, text) in enumerate(rows):
        if re.search(r"\bthe\W+of\W+a\b", text or ""):
            is_contaminated, n_items, *best_match = expected[n]
            expected[n] = (
                True,
                n_items + 1,
                *(best_match if is_contaminated else (9, 3)),
            )

    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    marked_df = mark_contaminated(documents(spark, rows), benchmark, ANY_OVERLAP)
    assert_marks(
        marked_df, [(doc_id, *values) for (doc_id, _), values in zip(rows, expected)]
    )


def test_items_shorter_than_every_mask_are_matched_in_full(spark):
    items = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in range(1, 8)]
    rows, expected = [], []
    for n, item in items:
        edited_item = item.replace(f"x{n // 2}", "other")
        texts = [
            item,
            f"{make_text(n, 30)} ({item.upper()}) {make_text(0, 30)}",
            edited_item,
            item[4:],
        ]
        rows += enumerate(texts, 10 * n)
        single_edit_result = (True, 1, n, n - 1) if n == 7 else (False, 0, None, 0)
        expected += [(True, 1, n, n)] * 2 + [single_edit_result] * 2

    benchmark = spark.createDataFrame(
        [*items, (8, " ?! ")], "item_id bigint, text string"
    )
    marked_df = mark_contaminated(documents(spark, rows), benchmark, ANY_OVERLAP)
    assert_marks(
        marked_df, [(doc_id, *values) for (doc_id, _), values in zip(rows, expected)]
    )


def test_counts_each_item_sharing_a_passage_once(spark):
    full_text = " ".join(ITEM)
    items = [
        (1, full_text),
        (1, full_text),
        (2, f"{make_text(1, 20)} {full_text}"),
        (None, full_text),
    ]
    items += [
        (3, f"{' '.join(ITEM[:20])} {make_text(2, 20)}"),
        (4, "Say cheese"),
        (5, "say, cheese"),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [
        (10, full_text),
        (11, " ".join(ITEM[20:33])),
        (12, "now say cheese"),
        (13, "clean"),
    ]
    docs = documents(spark, rows)

    contaminated_rows = [
        (10, True, 4, 1, 13),
        (11, True, 3, 1, 13),
        (12, True, 2, 4, 2),
    ]
    assert_marks(
        mark_contaminated(docs, benchmark, ANY_OVERLAP),
        [*contaminated_rows, (13, False, 0, None, 0)],
    )
    pairs = [(10, n, 13, 0) for n in (1, 2, 3, None)] + [
        (11, n, 13, 0) for n in (1, 2, None)
    ]
    assert_rows(find_overlaps(docs, benchmark), [*pairs, (12, 4, 2, 1), (12, 5, 2, 1)])
    assert [
        row.doc_id for row in drop_contaminated(docs, benchmark, ANY_OVERLAP).collect()
    ] == [13]


@pytest.mark.parametrize("masks", [("111111",), ("0111",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="mask"):
        SpacedSeeds(masks)


def test_common_word_match_is_inconclusive_and_not_dropped(spark):
    question = "which of these rivers is the longest in the land"
    # A synthetic Chinese question, embedded in a longer sentence below.
    chinese = "下列哪一条河流是这个国家最长的河流并且流经三个省份"
    items = [(1, "The"), (2, question), (3, chinese)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [
        (1, "the end"),
        (2, question.replace("is", "was")),
        (3, f"老师问{chinese}，没人回答"),
    ]
    docs = documents(spark, [*rows, (4, "clean"), (None, question)])
    marked_df = mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "inconclusive"
    )
    assert_rows(marked_df, [(n, n not in (1, 4), n == 1) for n in (1, 2, 3, 4, None)])
    assert_rows(drop_contaminated(docs, benchmark).select("doc_id"), [(1,), (4,)])


def test_overlaps_match_brute_force_sliding_window(spark):
    rng = random.Random(0)
    items = [rng.choices("abc", k=size) for size in [*range(1, 18), 25]]
    texts = [rng.choices("abc", k=rng.randint(0, 150)) for _ in range(60)]

    def count_max_matches(text, item):
        padded = [""] * len(item) + text
        alignments = (
            list(map(str.__eq__, item, padded[shift:])) for shift in range(len(padded))
        )
        return max(
            sum(matches[n : n + 13]) for matches in alignments for n in range(len(item))
        )

    expected = [
        (doc_id, item_id, n_matches)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 13 * (n_matches := count_max_matches(text, item)) >= 11 * min(len(item), 13)
    ]
    docs, benchmark = (
        documents(spark, list(enumerate(map(" ".join, t)))) for t in (texts, items)
    )
    overlaps_df = find_overlaps(docs, benchmark.withColumnRenamed("doc_id", "item_id"))
    assert_rows(overlaps_df.drop("first_word"), expected)
    assert len({item_id for _, item_id, _ in expected}) >= 15
