"""Check streaming jobs against batch results across micro-batches, restarts and replays."""

import os
import random
import threading
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barlake.operators.versions import newest_bars
from barlake.schemas import LANDED_BARS, REPLIES, TICKS
from barlake.sources.tables import read_table
from barlake.streaming import queries, refresh, replies, trades
from barlake.streaming.landing import TriggerConfig
from tests.builders import bar, table
from tests.compare import assert_rows
from tests.crashes import drop_last_commit

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

UPSERT_JOBS = {
    "prices": (refresh.stream_price_upsert, "landed_bars", queries.stream_price_upsert),
    "bars": (trades.stream_intraday_bars, "ticks", queries.stream_intraday_bars),
    "last trades": (trades.stream_last_trade, "ticks", queries.stream_last_trade),
}


class LandingFileWriter:
    """Write a table's rows in random order to landing files with decreasing modification times."""

    def __init__(self, data_dir: str, name: str, landing: str, files: int = 3):
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
        indices = random.Random(3).sample(range(len(arrow_table)), len(arrow_table))
        self.waiting = [
            arrow_table.take(indices[start::files]) for start in range(files)
        ]
        self.landing = Path(landing)
        self.landing.mkdir()

    def land(self, files: int) -> None:
        for _ in range(files):
            staging_path = self.landing / "_incoming"
            pq.write_table(self.waiting.pop(), staging_path)
            mtime = 1e9 + 1e7 * len(self.waiting)
            os.utime(staging_path, (mtime, mtime))
            staging_path.rename(self.landing / f"{len(self.waiting)}.parquet")


@pytest.fixture
def folders(folder):
    return folder("landing"), folder("target"), folder("checkpoint")


def test_daily_refresh_appends_each_row_exactly_once(spark, awkward_dir, folders):
    landing, target, checkpoint = folders
    writer = LandingFileWriter(awkward_dir, "landed_bars", landing)
    assert refresh.daily_refresh(spark, *folders).isEmpty()
    writer.land(1)
    refresh.daily_refresh(spark, *folders)
    drop_last_commit(checkpoint)
    writer.land(2)
    for _ in range(2):
        latest_df = refresh.daily_refresh(spark, *folders, ONE_FILE_PER_BATCH)
        landed_df = read_table(spark, awkward_dir, "landed_bars")
        assert_rows(refresh.read_refreshed(spark, target), landed_df)
        assert_rows(latest_df, newest_bars(landed_df))


def test_upsert_reads_only_affected_month_partitions(spark, folders):
    landing, target, _ = folders
    for load_id, days in enumerate((["2024-01-02", "2024-05-02"], ["2024-05-02"])):
        rows = [bar("A", day, load_id=load_id) for day in days]
        table(spark, LANDED_BARS, rows).write.mode("append").parquet(landing)
        merged_df = refresh.stream_price_upsert(spark, *folders)
        for file in Path(target, "month=2024-01").glob("*.parquet"):
            # Corrupt the file so that the next upsert fails if it reads it.
            file.write_bytes(b"not a Parquet file")
    may_df = spark.read.parquet(f"{target}/month=2024-05")
    assert_rows(may_df.select("load_id", "first_load_id"), [(1, 0)])
    assert len(merged_df.inputFiles()) == 2


def test_trade_batch_reads_only_affected_hour_partitions(spark, folders):
    landing, target, checkpoint = folders
    for batch in ([(9, 31), (14, 2)], [(14, 1)]):
        times = [datetime(2024, 5, 2, *hour_minute) for hour_minute in batch]
        rows = [
            dict(trade_id=t.minute, ticker="A", traded_at=t, price=t.minute)
            for t in times
        ]
        table(spark, TICKS, rows).write.mode("append").parquet(landing)
        trades.stream_intraday_bars(spark, *folders)
        for table_path in (target, f"{checkpoint}/trades"):
            (file,) = Path(table_path, "hour=2024-05-02_09").glob("*.parquet")
            # Corrupt the file so that the next batch fails if it reads it.
            file.write_bytes(b"not a Parquet file")
    afternoon_df = spark.read.parquet(f"{target}/hour=2024-05-02_14")
    assert_rows(afternoon_df.select("open", "close", "trades"), [(1.0, 2.0, 2)])


def test_trade_log_partition_is_compacted_on_later_write(spark, folders):
    landing, _, checkpoint = folders
    for minute in (3, 1, 1, 2):
        trade = dict(
            trade_id=minute, ticker="A", traded_at=datetime(2024, 5, 2, 9, minute)
        )
        ticks_df = table(spark, TICKS, [{**trade, "price": minute}])
        ticks_df.coalesce(1).write.mode("append").parquet(landing)
    bars_df = trades.stream_intraday_bars(
        spark, *folders, ONE_FILE_PER_BATCH, log_files=1
    )
    assert_rows(bars_df.select("open", "close", "trades"), [(1.0, 3.0, 3)])
    trade_log_df = spark.read.parquet(f"{checkpoint}/trades")
    assert len(trade_log_df.inputFiles()) == 2 and trade_log_df.count() == 3


def test_stream_keeps_running_with_processing_time_trigger(spark, awkward_dir, folders):
    landing, target, _ = folders
    writer = LandingFileWriter(awkward_dir, "landed_bars", landing, files=2)
    expected_count = sum(map(len, writer.waiting))
    args = spark, *folders, TriggerConfig(every="200 milliseconds")
    job_thread = threading.Thread(target=refresh.daily_refresh, args=args)
    job_thread.start()
    try:
        writer.land(2)
        deadline = time.monotonic() + 120
        while refresh.read_refreshed(spark, target).count() < expected_count:
            assert time.monotonic() < deadline
            time.sleep(0.5)
        assert job_thread.is_alive()
    finally:
        for stream in spark.streams.active:
            stream.stop()
        job_thread.join()
