"""Tests that merges resolve affected partitions once, then read and rewrite only those."""

import pytest
from pyspark.sql.types import StructType

from barlake.storage.keyed import MAX_FILTER_PARTITIONS, KeyedTable, upsert_by_key
from tests.builders import read_data_files, table
from tests.compare import assert_rows
from tests.crashes import SimulatedCrash, killed

TICKERS = ("0050", "^BCD", "BCD=X", "BCD/W", "BCD U", "A*", "{A,B}", "%41", "")


@pytest.fixture
def rows(spark):
    schema = StructType.fromDDL("id int, price int, ticker string, quarter string")
    return lambda *records: table(
        spark, schema, (dict(zip(schema.names, row)) for row in records)
    )


@pytest.mark.parametrize("named", [MAX_FILTER_PARTITIONS, 1])
def test_rewrites_only_affected_partitions_with_special_characters(
    spark, folder, rows, named
):
    q1_rows = [(n, 1, ticker, "Q1") for n, ticker in enumerate(TICKERS)]
    q2_rows = [(100 + n, 1, ticker, "Q2") for n, ticker in enumerate(TICKERS)]
    prices = KeyedTable(folder("prices"), rows().schema, ("ticker", "quarter"), named)
    prices.merge(rows(*q1_rows, *q2_rows), upsert_by_key("id"))
    files_before = read_data_files(prices.path)

    new_rows = [
        (200 + n, 2, ticker, "Q2") for n, ticker in enumerate([*TICKERS[1:], "NEW"])
    ]
    prices.merge(rows((0, 2, TICKERS[0], "Q1"), *new_rows), upsert_by_key("id"))
    assert_rows(
        prices.read(spark),
        [(0, 2, TICKERS[0], "Q1"), *q1_rows[1:], *q2_rows, *new_rows],
    )
    assert len(files_before.items() & read_data_files(prices.path).items()) == len(
        TICKERS
    )


def test_merge_lists_only_affected_partitions(folder, rows):
    prices = KeyedTable(folder("prices"), rows().schema, "ticker")
    listed_files = []

    def upsert_spy(existing_df, changes_df):
        listed_files.extend(existing_df.inputFiles())
        return upsert_by_key("id")(existing_df, changes_df)

    prices.merge(rows((1, 1, "A", "Q1"), (2, 1, "B", "Q1")), upsert_spy)
    prices.merge(rows((3, 1, "B", "Q1")), upsert_spy)
    prices.merge(rows((4, 1, "C", "Q1")), upsert_spy)
    assert [file.split("/")[-2] for file in listed_files] == ["ticker=B"]


@pytest.mark.parametrize("named", [MAX_FILTER_PARTITIONS, 0])
def test_null_partition_key_preserves_existing_rows(
    spark, folder, rows, no_broadcasts, named
):
    prices = KeyedTable(folder("prices"), rows().schema, "ticker", named)
    for change in ((1, 1, "", "Q1"), (2, 1, None, "Q1")):
        prices.merge(rows(change), upsert_by_key("id"))
    assert_rows(prices.read(spark).select("id"), [(1,), (2,)])


def test_new_partitions_skip_staging_and_are_not_duplicated_after_crash(
    spark, folder, rows
):
    prices = KeyedTable(folder("prices"), rows().schema, "ticker")
    upserted_ids = []

    def upsert_spy(existing_df, changes_df):
        upserted_ids.append(sorted(row.id for row in changes_df.collect()))
        return upsert_by_key("id")(existing_df, changes_df)

    prices.merge(rows((1, 1, "É/W", "Q1")), upsert_spy)
    changes = [(1, 2, "É/W", "Q1"), (2, 2, "NEW", "Q1")]
    with killed("after staging"), pytest.raises(SimulatedCrash):
        prices.merge(rows(*changes), upsert_spy)
    prices.merge(rows(*changes), upsert_spy)
    assert upserted_ids == [[1], [1, 2]]
    assert_rows(prices.read(spark), changes)
