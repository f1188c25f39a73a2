"""Tests for the price job with providers that accept multiple symbols per request."""

from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd

from barlake.plans.grouped_run import grouped_price_run
from barlake.schemas import REPLIES
from barlake.sources.provider import RecordedProvider
from barlake.sources.replies import UNADJUSTED_LABELS
from barlake.storage.lake import read_lake
from tests.builders import make_reply, table
from tests.compare import assert_rows

AS_OF = date(2024, 5, 31)


def test_retries_only_symbols_in_failed_group(spark, folder):
    call_log = Path(folder("calls"))
    labels = list(UNADJUSTED_LABELS)

    def download(symbols, start, end):
        with call_log.open("a") as log:
            log.write("".join(sorted(symbols)) + "\n")
        if "B" in symbols:
            raise ConnectionError("made up for the test")
        known_symbols = [symbol for symbol in symbols if symbol != "D"]
        return pd.DataFrame(
            1.0, [end], pd.MultiIndex.from_product([known_symbols, labels])
        )

    outcomes = grouped_price_run(
        spark, list("ABCDA"), download, folder("lake"), group_size=2
    )
    assert_rows(
        outcomes,
        [("A", 0, True, "loaded", 1), ("B", 0, True, "failed", 0)]
        + [("C", 1, False, "loaded", 1), ("D", 1, False, "unknown", 0)],
    )
    assert sorted(call_log.read_text().split()) == ["A", "AB", "B", "CD"]
    assert_rows(read_lake(spark, folder("lake")).select("ticker"), [("A",), ("C",)])


def test_recorded_replies_produce_every_status(spark, folder):
    prices = {
        "2024-04-30": 2.0,
        "2024-05-01": 4.0,
        "2024-05-31": 6.0,
        "2024-06-03": 8.0,
    }
    replies = [
        make_reply(1, "A", prices, error="superseded"),
        make_reply(2, "A", prices),
        make_reply(3, "B", prices, error=""),
        make_reply(4, "D", prices, dates=None),
        make_reply(5, "E", {"2024-04-30": 2.0}),
    ]
    provider = RecordedProvider(table(spark, REPLIES, replies))
    assert_rows(
        grouped_price_run(spark, list("ABCDEF"), provider, folder("lake"), AS_OF, 3),
        [
            ("A", 0, True, "loaded", 2),
            ("B", 0, True, "failed", 0),
            ("C", 0, True, "unknown", 0),
        ]
        + [("D", 1, False, "malformed", 0), ("E", 1, False, "loaded", 0)]
        + [("F", 1, False, "unknown", 0)],
    )
    stored_df = read_lake(spark, folder("lake")).select("ticker", "date", "open")
    assert_rows(stored_df, [("A", "2024-05-01", 2.0), ("A", "2024-05-31", 3.0)])


def test_many_symbols_fill_request_groups_and_empty_result_writes_nothing(
    spark, folder
):
    symbols = [f"S{n}" for n in range(2000)]
    provider = RecordedProvider(table(spark, REPLIES, []))
    outcomes = grouped_price_run(
        spark, symbols, provider, folder("lake"), AS_OF
    ).collect()
    group_sizes = Counter(row.request_group for row in outcomes)
    assert (
        len(outcomes) == 2000
        and max(group_sizes.values()) == 6
        and len(group_sizes) < 340
    )
    assert not Path(folder("lake")).exists()
