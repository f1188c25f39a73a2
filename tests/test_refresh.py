"""Tests for the daily refresh lake: snapshot and tail reads, compaction and crash recovery."""

import math
import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from barlake.schemas import LANDED_BARS, LOADED_BARS
from barlake.storage import refreshed
from barlake.storage.lake import append_bars, read_lake
from barlake.storage.maintenance import compact_lake
from barlake.storage.partitioned import IncompatibleFolderError
from barlake.storage.refreshed import BatchId, RefreshedLake, CompactionPolicy
from barlake.streaming.landing import TriggerConfig
from barlake.streaming.refresh import daily_refresh
from tests.builders import bar, read_data_files, get_executed_plan, table
from tests.compare import assert_rows
from tests.crashes import CRASH_POINTS, SimulatedCrash, drop_last_commit, killed

MAY_2 = "2024-05-02"


def load(load_id, *extra_rows):
    """Build the rows of one load, always including a duplicate row and an empty ticker."""
    rows = [bar("A", MAY_2, float(load_id))] * 2 + [
        bar("", MAY_2, math.nan),
        *extra_rows,
    ]
    return [{**row, "load_id": load_id} for row in rows]


# Listed in arrival order, which differs from load_id order.
LOADS = [
    load(2, bar("A", "2023-01-05"), bar("0050", "2024-04-30")),
    load(5, bar("0050", "2024-04-30", None), bar("A", "tail")),
    load(1, bar("0050", "2024-04-30", 1.0), bar("A", "")),
    load(7, bar("A", "2024-06-03")),
    load(3, bar("A", "tail", 3.0)),
]


@pytest.fixture
def lake(folder):
    return RefreshedLake(
        folder("lake"), CompactionPolicy(tail_batches=2, spare_files=2)
    )


def add(spark, lake, *batch_numbers):
    for number in batch_numbers:
        lake.add(table(spark, LANDED_BARS, LOADS[number]), BatchId("stream", number))


def get_latest_rows(num_batches):
    rows = sorted(
        (r for batch in LOADS[:num_batches] for r in batch), key=lambda r: r["load_id"]
    )
    latest_by_key = {(row["ticker"], row["date"]): row for row in rows}
    return [[row[name] for name in LOADED_BARS.names] for row in latest_by_key.values()]


def assert_latest_rows(spark, lake, num_batches):
    rows = [
        [row.get(name) for name in LANDED_BARS.names]
        for row in sum(LOADS[:num_batches], [])
    ]
    assert_rows(lake.rows(spark), rows)
    assert_rows(lake.newest(spark), get_latest_rows(num_batches))


def snapshot_files(lake):
    return read_data_files(f"{lake.path}/_refresh/bars")


def test_replays_are_idempotent_and_file_count_stays_bounded(spark, lake):
    for number in range(len(LOADS)):
        add(spark, lake, number, number)
        assert_latest_rows(spark, lake, number + 1)
        for files in (read_data_files(lake.path), snapshot_files(lake)):
            assert max(Counter(Path(name).parent for name in files).values()) <= 3
    assert read_lake(spark, lake.path).count() == sum(map(len, LOADS))


def test_read_scans_only_snapshot_and_tail(spark, lake):
    add(spark, lake, 0, 1)
    for name in read_data_files(lake.path):
        # Corrupt the files so that the read fails if it scans any ticker partition.
        Path(lake.path, name).write_text("not a Parquet file")
    latest_df = lake.newest(spark)
    assert_rows(latest_df, get_latest_rows(2))
    snapshot_plan, _ = get_executed_plan(latest_df).split("FileScan", 1)
    assert "Exchange" not in snapshot_plan and "Aggregate" not in snapshot_plan


def test_tail_merge_skips_unaffected_month_partitions(spark, lake):
    add(spark, lake, 0, 1)
    (unaffected_file,) = (name for name in snapshot_files(lake) if "2023-01" in name)
    # Corrupt the file so that the tail merge fails if it reads it.
    Path(lake.path, "_refresh/bars", unaffected_file).write_text("not a Parquet file")
    files_before = snapshot_files(lake)
    add(spark, lake, 2)
    assert files_before.keys() & snapshot_files(lake).keys() == {unaffected_file}
    tail_df = spark.read.parquet(f"{lake.path}/_refresh/bars/part=tail")
    assert_rows(tail_df.select("load_id").distinct(), [(1,)])


@pytest.mark.parametrize("number", [0, 1])
def test_replay_completes_partially_appended_batch(spark, lake, number):
    add(spark, lake, *range(number))
    original_add_files = refreshed.add_files
    files_before = read_data_files(lake.path)

    def add_all_but_one_file(*args):
        original_add_files(*args)
        Path(
            lake.path, min(read_data_files(lake.path).keys() - files_before.keys())
        ).unlink()
        raise SimulatedCrash

    with patch.object(refreshed, "add_files", add_all_but_one_file), pytest.raises(
        SimulatedCrash
    ):
        add(spark, lake, number)
    assert_rows(lake.newest(spark), get_latest_rows(number))
    compact_lake(spark, lake.path)
    add(spark, lake, number)
    assert_latest_rows(spark, lake, number + 1)


@pytest.fixture(scope="module")
def before_a_fold(spark, tmp_path_factory):
    lake = RefreshedLake(str(tmp_path_factory.mktemp("refreshed")))
    add(spark, lake, 0, 1)
    return lake.path


@pytest.mark.parametrize("point", CRASH_POINTS)
def test_interrupted_tail_merge_is_atomic_and_recovers_on_replay(
    spark, lake, before_a_fold, point
):
    shutil.copytree(before_a_fold, lake.path)
    with killed(point), pytest.raises(SimulatedCrash):
        add(spark, lake, 2)
    assert_rows(
        lake.newest(spark), get_latest_rows(2 if point == "after staging" else 3)
    )
    add(spark, lake, 2)
    assert_latest_rows(spark, lake, 3)


def test_interrupted_compaction_preserves_all_rows(spark, lake, before_a_fold):
    shutil.copytree(before_a_fold, lake.path)
    with killed("while moving files"), pytest.raises(SimulatedCrash):
        compact_lake(spark, lake.path)
    assert_latest_rows(spark, lake, 2)
    add(spark, lake, 1)
    assert_latest_rows(spark, lake, 2)
    assert len(read_data_files(lake.path)) == 3


def test_rejects_incompatible_writers(spark, lake, before_a_fold, folder):
    shutil.copytree(before_a_fold, lake.path)
    df = table(spark, LANDED_BARS, LOADS[2])
    with pytest.raises(IncompatibleFolderError, match="belongs to a stream"):
        append_bars(df, lake.path)
    for batch_id in (BatchId("another stream", 2), BatchId("stream", 0)):
        with pytest.raises(IncompatibleFolderError, match="another checkpoint"):
            lake.add(df, batch_id)
    assert_latest_rows(spark, lake, 2)

    append_bars(df, folder("plain"))
    with pytest.raises(IncompatibleFolderError, match="no snapshot"):
        RefreshedLake(folder("plain")).add(df, BatchId("stream", 0))


def test_stream_merges_tail_across_restarts_and_rejects_new_checkpoint(
    spark, lake, folder
):
    def run_refresh(checkpoint="checkpoint"):
        paths = folder("landing"), lake.path, folder(checkpoint)
        daily_refresh(spark, *paths, TriggerConfig(files_per_batch=1), lake.upkeep)

    for loads in (LOADS[:3], LOADS[3:4]):
        for rows in loads:
            writer = table(spark, LANDED_BARS, rows).coalesce(1).write
            writer.mode("append").parquet(folder("landing"))
        run_refresh()
        drop_last_commit(folder("checkpoint"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_refresh("new checkpoint")
    assert_latest_rows(spark, lake, 4)


def test_change_feed_contains_only_added_or_corrected_bars(spark, lake):
    add(spark, lake, 0, 1, 2, 3)

    def read_changes(after, until):
        changes_df = lake.changes(spark, after, until)
        return changes_df.select(
            "ticker", "date", "change", "load_id", "previous_load_id"
        )

    corrected = [
        ("A", MAY_2, "corrected", 5, 2),
        ("0050", "2024-04-30", "corrected", 5, 2),
    ]
    assert_rows(read_changes(0, 1), [*corrected, ("A", "tail", "added", 5, None)])
    # A late-arriving load inserts missing bars but does not overwrite newer versions.
    assert_rows(read_changes(1, 2), [("A", "", "added", 1, None)])
    assert read_changes(3, 3).isEmpty()
    assert_rows(
        lake.changes(spark, -1, 1).select(*LOADED_BARS.names), get_latest_rows(2)
    )


def test_change_feed_rejects_uncommitted_batch(spark, lake):
    add(spark, lake, 0)
    with patch.object(
        refreshed, "add_files", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        add(spark, lake, 1)
    assert lake.last_batch(spark) == 0
    with pytest.raises(IncompatibleFolderError):
        lake.changes(spark, 0, 1)
    add(spark, lake, 1)
    assert lake.changes(spark, 0, lake.last_batch(spark)).count() == 3


def test_date_range_read_prunes_month_partitions(spark, lake):
    add(spark, lake, 0, 1)
    for month in ("2023-01", "2024-04"):
        (file,) = Path(lake.path, "_refresh", "bars", f"part={month}").glob("*.parquet")
        # Corrupt the file so that the read fails unless this partition is pruned.
        file.write_bytes(b"not a Parquet file")
    may_df = lake.newest(spark, date(2024, 5, 1), date(2024, 5, 31))
    assert_rows(may_df, [row for row in get_latest_rows(2) if row[0] == MAY_2])
