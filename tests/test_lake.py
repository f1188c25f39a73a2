import itertools
import math
import os
import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql.functions import col, lit, raise_error, rand, when

from barlake.plans.price_ingest import load_bars
from barlake.schemas import BARS, CORPORATE_ACTIONS, LOADED_BARS, PRICE_COLUMNS, SYMBOLS
from barlake.session import overridden
from barlake.storage import files, partitioned
from barlake.storage.inventory import get_lake_state
from barlake.storage.lake import (
    bootstrap_price_table,
    append_bars,
    read_lake,
    read_price_table,
    upsert_loads,
    read_watchlist_month,
)
from barlake.storage.maintenance import (
    compact_lake,
    reload_split_symbols,
    unify_volume_type,
)
from barlake.storage.partitioned import IncompatibleFolderError, replace_partitions
from tests.awkward import EDGE_CASE_TICKERS
from tests.builders import bar, read_data_files, history, get_executed_plan, table
from tests.compare import assert_rows
from tests.crashes import CRASH_POINTS, SimulatedCrash, killed

OLD_DAY = "2024-01-02"
DAY = "2024-05-01"
NEXT_DAY = "2024-05-02"


@pytest.fixture
def lake(folder):
    return folder("lake")


def create_bars_df(spark, *tickers):
    return table(spark, BARS, [bar(ticker, DAY) for ticker in tickers])


def files_per_partition(lake):
    return Counter(Path(name).parent.name for name in read_data_files(lake))


def get_ticker_files(lake, ticker):
    files = {
        name: file
        for name, file in read_data_files(lake).items()
        if f"={ticker}/" in name
    }
    assert files
    return files


def test_edge_case_tickers_round_trip(spark, lake):
    bars = create_bars_df(spark, *EDGE_CASE_TICKERS, "*", "{a}", "a:b", "_")
    assert append_bars(bars, lake) == bars.count()
    assert read_lake(spark, lake).dtypes == bars.dtypes
    assert_rows(read_lake(spark, lake), bars)


def test_numeric_tickers_keep_leading_zeros(spark, lake):
    append_bars(create_bars_df(spark, "0050", "50"), lake)
    assert_rows(read_lake(spark, lake).select("ticker"), [("0050",), ("50",)])


def test_appending_twice_duplicates_rows_and_keeps_existing_files(spark, lake):
    bars = table(
        spark, LOADED_BARS, [bar("A", DAY, load_id=1), bar("B", DAY, None, load_id=1)]
    )
    append_bars(bars, lake)
    files_before = read_data_files(lake)
    append_bars(bars, lake)
    assert files_before.items() <= read_data_files(lake).items()
    assert_rows(read_lake(spark, lake), bars.union(bars).drop("load_id"))
    assert pq.read_schema(Path(lake, min(files_before))).names == [
        "date",
        *PRICE_COLUMNS,
        "volume",
    ]


def test_empty_load_creates_no_directory(spark, lake):
    assert append_bars(create_bars_df(spark), lake) == 0
    assert not os.path.exists(lake)
    assert read_lake(spark, lake).isEmpty()


def test_temporary_files_from_crashed_append_are_never_committed(spark, lake):
    append_bars(create_bars_df(spark, "A"), lake)
    orphan_dir = Path(
        lake, "_temporary", "0", "task_202405010900_0001_m_000000", "ticker=B"
    )
    shutil.copytree(Path(lake, "ticker=A"), orphan_dir)
    append_bars(create_bars_df(spark, "A"), lake)
    assert_rows(read_lake(spark, lake), create_bars_df(spark, "A", "A"))


def test_hot_symbol_is_written_by_multiple_tasks(spark, lake):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        lit(DAY).alias("date"),
        when(col("id") % 100 == 0, "QUIET").otherwise("HOT").alias("ticker"),
        *(rand(seed).alias(name) for seed, name in enumerate(PRICE_COLUMNS)),
        col("id").alias("volume"),
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}):
        assert append_bars(skewed_df, lake) == 60_000
    assert files_per_partition(lake)["ticker=HOT"] > 2


def test_appends_and_reads_list_only_staging_directory(spark, lake):
    append_bars(create_bars_df(spark, "A"), lake)
    with patch.object(
        partitioned, "child_names", wraps=files.child_names
    ) as listing_spy:
        with patch.object(files, "child_names", listing_spy):
            append_bars(create_bars_df(spark, "B"), lake)
            read_lake(spark, lake)
    assert {call.args[1] for call in listing_spy.call_args_list} == {f"{lake}/_staged"}


def test_jvm_call_count_is_independent_of_symbol_count(spark, folder):
    gateway = spark.sparkContext._gateway._gateway_client

    def count_jvm_calls(count):
        lake = folder(f"[odd] {{lake,{count}}}")
        keys = [f"^A/{n} }},é" for n in range(count)]
        for key in [*keys, "STAYS"]:
            Path(lake, "ticker=" + key.replace("^", "%5E").replace("/", "%2F")).mkdir(
                parents=True
            )
        with patch.object(
            gateway, "send_command", wraps=gateway.send_command
        ) as send_spy:
            assert files.find_nonstandard_partitions(spark, lake, "ticker") == []
            hidden_dir = files.hide_partitions(spark, lake, "ticker", [*keys, "ABSENT"])
        assert sorted(os.listdir(lake)) == [Path(hidden_dir).name, "ticker=STAYS"]
        assert len(os.listdir(hidden_dir)) == count
        return sum(
            call.args[0].startswith(CALL_COMMAND_NAME)
            for call in send_spy.call_args_list
        )

    assert 0 < count_jvm_calls(200) == count_jvm_calls(2)


def test_empty_loads_leave_lake_state_unchanged(spark, lake):
    assert load_bars(create_bars_df(spark), lake).rows == 0
    assert get_lake_state(spark, lake) == (False, 0, 0, 0, 0)
    load_bars(create_bars_df(spark, "A", ""), lake)
    loaded_state = get_lake_state(spark, lake)
    assert loaded_state[:4] == (
        True,
        2,
        2,
        sum(map(len, read_data_files(lake).values())),
    )
    load_bars(create_bars_df(spark), lake)
    assert get_lake_state(spark, lake) == loaded_state
    compact_lake(spark, lake)
    assert get_lake_state(spark, lake).digest != loaded_state.digest


def test_rejects_batch_writes_to_streaming_sink_directory(spark, lake):
    os.makedirs(os.path.join(lake, "_spark_metadata"))
    with pytest.raises(ValueError, match="belongs to a stream"):
        append_bars(create_bars_df(spark, "A"), lake)


def test_watchlist_read_prunes_other_partitions(spark, lake, folder):
    append_bars(create_bars_df(spark, "A", "A", "B"), lake)
    for file in Path(lake, "ticker=B").glob("*.parquet"):
        # Deliberately corrupted, so that opening it would fail the read.
        file.write_bytes(b"not a Parquet file")
    table(spark, SYMBOLS, [{"ticker": "A"}, {"ticker": None}]).write.parquet(
        folder("watched")
    )
    for watchlist in (["A"], spark.read.parquet(folder("watched"))):
        month_df = read_watchlist_month(spark, lake, watchlist, date(2024, 5, 31))
        assert_rows(month_df.select("ticker", "copies"), [("A", 2)])
        assert "GreaterThan(date,2024-04-30)" in get_executed_plan(month_df)


@pytest.fixture
def bloated(spark, lake):
    """Append the same rows to the lake three times and return the distinct rows."""
    rows = [
        bar("A", DAY),
        bar("A", DAY, 11.0),
        bar("", DAY, math.nan),
        bar("0050", DAY, None),
    ]
    for _ in range(3):
        append_bars(table(spark, BARS, rows), lake)
    return table(spark, BARS, rows)


def test_compaction_deduplicates_into_one_file_per_symbol(spark, lake, bloated):
    for _ in range(2):
        assert compact_lake(spark, lake) == 4
        assert_rows(read_lake(spark, lake), bloated)
        assert set(files_per_partition(lake).values()) == {1}
    assert [name for name in os.listdir(lake) if name.startswith("_staged")] == []


def test_compaction_splits_large_partitions_without_increasing_file_count(spark, lake):
    days = [str(day) for day in range(300)]
    for batch in (days[:100], days[100:200], days[200:]):
        append_bars(table(spark, BARS, [bar("LARGE", day) for day in batch]), lake)
    append_bars(table(spark, BARS, [bar("SINGLE", day) for day in days]), lake)
    assert compact_lake(spark, lake, file_bytes=100) == 600
    file_counts = files_per_partition(lake)
    assert 1 < file_counts["ticker=LARGE"] <= 3 and file_counts["ticker=SINGLE"] == 1


def test_compaction_can_skip_partitions_with_few_files(spark, lake):
    for tickers in (["", "BLOATED", "TIDY"], ["", "BLOATED", "TIDY"], ["", "BLOATED"]):
        append_bars(create_bars_df(spark, *tickers), lake)
    # Deliberately corrupted, so that opening them would fail.
    for name in get_ticker_files(lake, "TIDY"):
        Path(lake, name).write_text("not a Parquet file")
    files_before = get_ticker_files(lake, "TIDY")
    assert compact_lake(spark, lake, spare_files=2) == 2
    assert compact_lake(spark, lake, spare_files=2) == 0
    assert get_ticker_files(lake, "TIDY") == files_before
    assert_rows(
        read_lake(spark, lake).filter("ticker != 'TIDY'"),
        create_bars_df(spark, "", "BLOATED"),
    )


@pytest.mark.parametrize("point", CRASH_POINTS)
def test_crashed_compaction_loses_no_data_and_completes_on_rerun(
    spark, lake, bloated, point
):
    with killed(point), pytest.raises(SimulatedCrash):
        compact_lake(spark, lake)
    assert_rows(read_lake(spark, lake).distinct(), bloated)
    compact_lake(spark, lake)
    assert_rows(read_lake(spark, lake), bloated)
    assert list(files_per_partition(lake).values()) == [1, 1, 1]


def test_replace_partitions_cleans_up_after_early_failure(spark, lake, bloated):
    entries_before = sorted(os.listdir(lake))
    failing_df = bloated.withColumn("low", raise_error("no such price").cast("double"))
    with pytest.raises(Exception, match="no such price"):
        replace_partitions(failing_df, lake)
    assert sorted(os.listdir(lake)) == entries_before


def test_rows_appended_after_crash_are_preserved_on_rerun(spark, lake, bloated):
    with killed("while moving files"), pytest.raises(SimulatedCrash):
        compact_lake(spark, lake)
    with pytest.raises(RuntimeError, match="unfinished"):
        replace_partitions(bloated, lake)
    new_bars = table(spark, BARS, [bar("A", NEXT_DAY)])
    append_bars(new_bars, lake)
    compact_lake(spark, lake)
    assert_rows(read_lake(spark, lake), bloated.union(new_bars))


EXISTING_ROWS = [
    bar("A", DAY, 1.0),
    bar("A", DAY, 2.0),
    bar("A", OLD_DAY),
    bar("KEPT", DAY),
]
LOADS = [
    [bar("A", DAY, 3.0, load_id=1), bar("NEW", DAY, 4.0, load_id=1)],
    [bar("A", DAY, None, load_id=3)],
    [bar("A", DAY, 5.0, load_id=2), bar("NEW", DAY, 6.0, load_id=2)],
]
EXPECTED_MERGED_ROWS = [
    ("A", DAY, None, 3),
    ("A", OLD_DAY, 10.0, None),
    ("KEPT", DAY, 10.0, None),
    ("NEW", DAY, 6.0, 2),
]


def read_merged_prices(spark, lake):
    return read_price_table(spark, lake).select("ticker", "date", "close", "load_id")


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (1, 2, 0)])
def test_upsert_is_order_independent_and_leaves_other_symbols_unchanged(
    spark, lake, order
):
    bootstrap_price_table(table(spark, BARS, EXISTING_ROWS), lake)
    files_before = get_ticker_files(lake, "KEPT")
    for load_index in order:
        upsert_loads(table(spark, LOADED_BARS, LOADS[load_index]), lake)
    bootstrap_price_table(table(spark, BARS, EXISTING_ROWS[:2]), lake)
    assert_rows(read_merged_prices(spark, lake), EXPECTED_MERGED_ROWS)
    assert get_ticker_files(lake, "KEPT") == files_before


def test_upsert_rewrites_only_quarters_with_newer_bars(spark, lake):
    existing_rows = [
        bar(ticker, day) for ticker in "AB" for day in ("2023-11-01", "2024-05-02")
    ]
    bootstrap_price_table(table(spark, BARS, existing_rows), lake)
    files_before = read_data_files(lake)
    updates = [
        bar("A", "2024-05-02", 1.0, load_id=2),
        bar("B", "2023-11-01", 2.0, load_id=2),
    ]
    upsert_loads(table(spark, LOADED_BARS, updates), lake)
    files_after = read_data_files(lake)
    unchanged_dirs = {
        str(Path(name).parent) for name in files_before.keys() & files_after.keys()
    }
    assert unchanged_dirs == {"ticker=A/quarter=2023Q4", "ticker=B/quarter=2024Q2"}

    upsert_loads(
        table(spark, LOADED_BARS, [*updates[:1], {**updates[1], "load_id": 1}]), lake
    )
    assert read_data_files(lake) == files_after


def test_upsert_does_not_read_files_of_other_symbols(spark, lake):
    bootstrap_price_table(table(spark, BARS, EXISTING_ROWS), lake)
    for file in Path(lake, "ticker=KEPT").rglob("*.parquet"):
        # Deliberately corrupted, so that opening it would fail the upsert.
        file.write_bytes(b"not a Parquet file")
    upsert_loads(table(spark, LOADED_BARS, itertools.chain(*LOADS)), lake)
    updated_df = read_merged_prices(spark, lake).filter("ticker != 'KEPT'")
    assert_rows(updated_df, [row for row in EXPECTED_MERGED_ROWS if row[0] != "KEPT"])


@pytest.mark.parametrize("point", CRASH_POINTS)
def test_crashed_upsert_loses_no_data_and_completes_on_rerun(spark, lake, point):
    bootstrap_price_table(table(spark, BARS, EXISTING_ROWS), lake)
    loads_df = table(spark, LOADED_BARS, itertools.chain(*LOADS))
    with killed(point), pytest.raises(SimulatedCrash):
        upsert_loads(loads_df, lake)
    assert read_merged_prices(spark, lake).filter("ticker != 'NEW'").count() == 3
    upsert_loads(loads_df, lake)
    assert_rows(read_merged_prices(spark, lake), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("point", [None, "while moving files"])
def test_reloads_only_stored_symbols_with_splits(spark, lake, point):
    append_bars(create_bars_df(spark, "SPLIT", "EARLY", "EARLY", "NOHISTORY"), lake)
    files_before = get_ticker_files(lake, "EARLY")
    start, end = date(2024, 5, 2), date(2024, 5, 31)
    ex_dates = {
        "SPLIT": end,
        "NOHISTORY": end,
        "UNSTORED": end,
        "EARLY": date(2024, 5, 1),
    }
    actions = [
        {"ticker": ticker, "kind": "split", "ex_date": day}
        for ticker, day in ex_dates.items()
    ]
    history_df = history(
        spark, dict.fromkeys(("SPLIT", "EARLY", "UNSTORED"), [5.0, 6.0])
    )
    reload_args = lake, table(spark, CORPORATE_ACTIONS, actions), history_df, start, end
    if point:
        with killed(point), pytest.raises(SimulatedCrash):
            reload_split_symbols(spark, *reload_args)
    assert reload_split_symbols(spark, *reload_args) == 2
    assert_rows(
        read_lake(spark, lake).select("ticker", "close"),
        [
            ("SPLIT", 5.0),
            ("SPLIT", 6.0),
            ("EARLY", 10.0),
            ("EARLY", 10.0),
            ("NOHISTORY", 10.0),
        ],
    )
    assert get_ticker_files(lake, "EARLY") == files_before


def test_unifies_volume_type_across_externally_written_files(spark, lake):
    volumes = [
        ("MIXED", pa.array([2**62 + 1, None])),
        ("MIXED", pa.array([7.9, math.nan, 1e30])),
        ("^SMALL", pa.array([1.5], pa.float32())),
        ("^SMALL", pa.array([3], pa.int32())),
        ("WHOLE", pa.array([5])),
    ]
    for ticker, volume in volumes:
        rows = pa.Table.from_pylist([bar(ticker, DAY)] * len(volume)).drop_columns(
            "volume"
        )
        pq.write_to_dataset(
            rows.append_column("volume", volume), lake, partition_cols=["ticker"]
        )
    files_before = get_ticker_files(lake, "WHOLE")

    assert unify_volume_type(spark, lake) == 7
    expected = [("MIXED", volume) for volume in (2**62 + 1, None, 7, None, None)]
    expected += [("^SMALL", 1), ("^SMALL", 3), ("WHOLE", 5)]
    assert_rows(read_lake(spark, lake).select("ticker", "volume"), expected)
    types = {
        pq.read_schema(Path(lake, name)).field("volume").type
        for name in read_data_files(lake)
    }
    assert types == {pa.int64()}
    assert get_ticker_files(lake, "WHOLE") == files_before
    assert unify_volume_type(spark, lake) == 0


def test_nonstandard_partition_directories_are_copied_without_duplicating_rows(
    spark, lake, folder
):
    rows = pa.Table.from_pylist(
        [bar(ticker, DAY, volume=7.0) for ticker in ("A U", "A U", "^A")]
    )
    pq.write_to_dataset(rows, lake, partition_cols=["ticker"])
    files_before = read_data_files(lake)
    with pytest.raises(IncompatibleFolderError, match="A%20U"):
        unify_volume_type(spark, lake)

    assert unify_volume_type(spark, lake, target=folder("copy")) == 3
    with pytest.raises(IncompatibleFolderError, match="exists already"):
        unify_volume_type(spark, lake, target=folder("copy"))
    assert read_data_files(lake) == files_before
    assert compact_lake(spark, folder("copy")) == 2
    copied_df = read_lake(spark, folder("copy"))
    assert_rows(copied_df.select("ticker", "volume"), [("A U", 7), ("^A", 7)])
