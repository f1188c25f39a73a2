"""Tests for lakes with many small ticker partitions, where per-file overhead dominates runtime."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, format_string

from barlake.schemas import BARS, LANDED_BARS
from barlake.session import overridden
from barlake.storage import mounted
from barlake.storage.lake import append_bars, read_lake
from barlake.storage.partitioned import add_files
from barlake.storage.refreshed import BatchId, RefreshedLake, CompactionPolicy
from tests.awkward import EDGE_CASE_TICKERS
from tests.builders import bar, read_data_files, table
from tests.compare import assert_rows

DAY = "2024-05-02"
SYMBOLS = [f"S{i}" for i in range(200)]


def landed(spark, tickers, load_id=1):
    # This timestamp falls in the DST gap of the time zone set by `zone_with_clock_changes`.
    metadata = {
        "load_id": load_id,
        "landed_at": datetime(2024, 3, 10, 2, 59, 59, 999_999),
    }
    return table(
        spark, LANDED_BARS, [bar(ticker, DAY, **metadata) for ticker in tickers]
    )


def get_hadoop_io_bytes(spark):
    """Return the cumulative bytes written and read through Hadoop's local file system."""
    stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
        "file"
    )
    return Counter(
        {name: stats.getLong(name) for name in ("bytesWritten", "bytesRead")}
    )


def get_lake_size_bytes(lake_path):
    return sum(map(len, read_data_files(lake_path).values()))


def files_per_folder(lake_path):
    return Counter(str(Path(name).parent) for name in read_data_files(lake_path))


def test_append_bypasses_hadoop_for_partition_writes(spark, folder):
    path, df = folder("lake"), landed(spark, SYMBOLS)
    append_bars(df.limit(1), folder("other"))
    io_before = get_hadoop_io_bytes(spark)
    assert append_bars(df, path) == len(SYMBOLS)
    assert (get_hadoop_io_bytes(spark) - io_before)[
        "bytesWritten"
    ] < get_lake_size_bytes(path) / 4
    assert files_per_folder(path) == {f"ticker={ticker}": 1 for ticker in SYMBOLS}
    assert_rows(read_lake(spark, path), df.select(*BARS.names))
    assert [name for name in os.listdir(path) if "=" not in name] == ["_SUCCESS"]


def test_compaction_bypasses_hadoop_for_small_file_reads(spark, folder):
    lake = RefreshedLake(folder("lake"), CompactionPolicy(spare_files=2))
    loads = [landed(spark, SYMBOLS, load_id) for load_id in range(3)]
    for batch_number, load_df in enumerate(loads):
        lake.add(load_df, BatchId("stream", batch_number))
    size_bytes = get_lake_size_bytes(lake.path)
    io_before = get_hadoop_io_bytes(spark)
    assert lake.merge_files(spark) == 3 * len(SYMBOLS)
    assert (get_hadoop_io_bytes(spark) - io_before)["bytesRead"] < size_bytes / 4
    assert set(files_per_folder(lake.path).values()) == {1}
    assert_rows(lake.rows(spark), loads[0].union(loads[1]).union(loads[2]))


def test_mounted_and_viewfs_paths_produce_same_lake(
    spark, folder, zone_with_clock_changes
):
    os.mkdir(folder("store"))
    loads = [
        landed(spark, [*EDGE_CASE_TICKERS, "a%20b", "a:b"], load_id)
        for load_id in range(2)
    ]
    viewfs_conf = {
        "fs.viewfs.mounttable.lakes.link./store": f"file://{folder('store')}"
    }
    with overridden(spark, viewfs_conf):
        for path in (folder("a mount"), "viewfs://lakes/store/lake"):
            lake = RefreshedLake(path, CompactionPolicy(spare_files=1))
            for batch_number, load_df in enumerate(loads):
                lake.add(load_df, BatchId("stream", batch_number))
            assert_rows(lake.rows(spark), loads[0].union(loads[1]))
            assert lake.merge_files(spark) == 2 * loads[0].count()
            assert_rows(lake.rows(spark), loads[0].union(loads[1]))
    assert files_per_folder(folder("a mount")) == files_per_folder(folder("store/lake"))


def test_writes_one_file_per_symbol_across_arrow_batches(spark, folder):
    df = spark.range(1000).select(
        "id", format_string("S%d", col("id") % 3).alias("ticker")
    )
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}
    with overridden(spark, arrow_conf), patch.object(mounted, "_GROUP_ROWS", 100):
        assert add_files(df, folder("lake"), "ticker") == 1000
    assert list(files_per_folder(folder("lake")).values()) == [1, 1, 1]
    for name in read_data_files(folder("lake")):
        assert pq.read_metadata(Path(folder("lake"), name)).num_row_groups > 1
    assert_rows(spark.read.parquet(folder("lake")), df)


def test_task_retries_after_write_or_move_do_not_duplicate_rows(spark, folder):
    original_write = mounted.write_files
    original_move = mounted.move_files

    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    def write_and_fail_once(*args):
        yield from original_write(*args)
        fail_first_attempt()

    def move_and_fail_once(*args):
        original_move(*args)
        fail_first_attempt()

    df = landed(spark, SYMBOLS[:20]).select(*BARS.names)
    with patch.multiple(
        mounted, write_files=write_and_fail_once, move_files=move_and_fail_once
    ):
        assert append_bars(df, folder("lake")) == 20
    assert_rows(read_lake(spark, folder("lake")), df)


def test_append_leaves_no_visible_files_on_write_failure(spark, folder):
    original_write = mounted.write_files

    def write_and_fail(*args):
        yield from original_write(*args)
        raise OSError("made up for the test")

    with patch.object(mounted, "write_files", write_and_fail):
        with pytest.raises(Exception, match="made up for the test"):
            append_bars(landed(spark, ["A"]), folder("lake"))
    assert not read_data_files(folder("lake"))
