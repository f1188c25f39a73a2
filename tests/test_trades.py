"""Tests for aggregating trades into bars and for upstream trade screening."""

import random
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when

from barlake.audit import queries
from barlake.audit.screening import screen_trades, screened_trades
from barlake.operators.trades import (
    closing_trades,
    daily_bars,
    get_first_trades,
    intraday_bars,
    merge_closing_trades,
    intraday_sort_key,
)
from barlake.operators.windows import add_window_aggregates
from barlake.schemas import TICKS, TRADES
from barlake.session import overridden
from barlake.sources.tables import read_table
from barlake.streaming import queries as streams
from barlake.streaming import trades as trade_streams
from barlake.streaming.trades import stream_intraday_bars, stream_last_trade
from tests.builders import get_executed_plan, table
from tests.compare import assert_rows, fetch_sql_rows

BOUNDARY_IDS = (-(2**63), -(2**63) + 1, -1, 0, 2**53, 2**53 + 1, 2**63 - 2, 2**63 - 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_ordered_trades(day):
    """Build sorted trades for each edge-case timestamp and boundary ID, priced by index."""
    offsets = [
        timedelta(0),
        ONE_MICROSECOND,
        timedelta(hours=2.5),
        timedelta(hours=3),
        timedelta(1) - ONE_MICROSECOND,
    ]
    sorted_keys = [
        (day + offset, trade_id) for offset in offsets for trade_id in BOUNDARY_IDS
    ]
    return [
        dict(
            ticker="A",
            traded_at=traded_at,
            trade_id=trade_id,
            price=float(index),
            shares=1,
        )
        for index, (traded_at, trade_id) in enumerate(sorted_keys)
    ]


@pytest.mark.parametrize("day", [datetime(1969, 12, 31), datetime(2024, 3, 10)])
def test_trades_are_ordered_by_timestamp_and_id_without_precision_loss(
    spark, zone_with_clock_changes, day
):
    trades = make_ordered_trades(day)
    ticks_df = table(spark, TICKS, random.Random(0).sample(trades * 2, 2 * len(trades)))
    sort_keys = dict(ticks_df.select("price", intraday_sort_key()).collect())
    assert [sort_keys[price] for price in sorted(sort_keys)] == sorted(
        set(sort_keys.values())
    )
    daily_df = daily_bars(ticks_df.repartition(5)).select(
        "date", "open", "close", "trades"
    )
    assert_rows(daily_df, [(day.date(), 0.0, len(trades) - 1.0, len(trades))])
    hourly_df = intraday_bars(ticks_df, minutes=60).select("open", "close")
    assert_rows(hourly_df, [(0.0, 15.0), (16.0, 23.0), (24.0, 31.0), (32.0, 39.0)])


@pytest.mark.parametrize("build", [daily_bars, intraday_bars, closing_trades])
def test_trade_aggregation_plans_contain_no_sort(spark, awkward_dir, build):
    assert "Sort" not in get_executed_plan(
        build(read_table(spark, awkward_dir, "ticks"))
    )


def test_first_and_closing_trades_return_earliest_and_latest_rows_intact(spark):
    trades = make_ordered_trades(datetime(2024, 5, 2))
    trades[0]["shares"] = trades[-1]["shares"] = None
    ticks_df = table(
        spark, TRADES, random.Random(0).sample(trades * 2, 2 * len(trades))
    )
    first_df = get_first_trades(ticks_df, "ticker")
    assert [row.asDict() for row in first_df.collect()] == [trades[0]]
    assert "Sort" not in get_executed_plan(first_df)
    expected_closing = dict(trades[-1], day_high=len(trades) - 1.0, day_low=0.0)
    assert [row.asDict() for row in closing_trades(ticks_df).collect()] == [
        expected_closing
    ]


def test_merging_closing_trades_from_overlapping_batches_matches_full_feed(
    spark, awkward_dir
):
    ticks_df = read_table(spark, awkward_dir, "ticks")
    batches = (
        ticks_df.filter(pmod(F.hash("trade_id"), lit(3)) != bucket) for bucket in (0, 1)
    )
    left_df, right_df = map(closing_trades, batches)
    merged_df = merge_closing_trades(merge_closing_trades(left_df).union(right_df))
    assert_rows(merged_df, fetch_sql_rows(streams.stream_last_trade, awkward_dir))


def test_last_trades_persist_after_restart_with_new_checkpoint(spark, folder):
    def run_stream(name, *trades):
        rows = [
            dict(
                trade_id=trade_id,
                ticker="A",
                traded_at=datetime(2024, 5, day, hour),
                price=price,
            )
            for trade_id, day, hour, price in trades
        ]
        table(spark, TICKS, rows).write.parquet(folder(name))
        df = stream_last_trade(
            spark, folder(name), folder("last"), folder(f"{name}-checkpoint")
        )
        return df.select("trade_id", "day_high", "day_low")

    assert_rows(run_stream("early", (1, 2, 10, 5.0), (2, 2, 15, 7.0)), [(2, 7.0, 5.0)])
    assert_rows(run_stream("late", (3, 2, 12, 9.0), (4, 1, 16, 1.0)), [(2, 9.0, 5.0)])


def test_intraday_stream_rereads_only_hours_with_new_trades_from_log(spark, folder):
    def run_stream(*trades):
        rows = [
            dict(
                trade_id=n,
                ticker="A",
                traded_at=datetime(2024, 5, 2, hour),
                price=float(n),
            )
            for n, hour in trades
        ]
        table(spark, TICKS, rows).write.mode("append").parquet(folder("landing"))
        df = stream_intraday_bars(
            spark, folder("landing"), folder("bars"), folder("checkpoint")
        )
        return df.select("open", "close", "trades")

    run_stream((1, 9), (2, 10))
    with patch.object(
        trade_streams, "_reopened", wraps=trade_streams._reopened
    ) as reopened_spy:
        bars_df = run_stream((2, 10), (3, 10), (4, 11), (4, 11))
    assert reopened_spy.call_args.args[2] == ["2024-05-02_10"]
    assert_rows(bars_df, [(1.0, 1.0, 1), (2.0, 3.0, 2), (4.0, 4.0, 1)])


@pytest.mark.parametrize("rows_per_task", [2, 7, 100])
def test_skewed_key_is_split_across_partitions_without_changing_results(
    spark, rows_per_task
):
    key = when(col("id") % 3 > 0, col("id") % 2).when(col("id") % 5 > 0, col("id") % 90)
    df = spark.range(3000).withColumn("key", key)
    window_spec = Window.partitionBy("key").orderBy("id").rowsBetween(-4, 4)
    result_df = add_window_aggregates(
        df, ["key"], ["id"], 4, {"sum": F.sum("id")}, rows_per_task
    )
    assert_rows(result_df, df.withColumn("sum", F.sum("id").over(window_spec)))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = result_df.select(
            "key", "sum", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in rows if row.key == 1}) > 3


def test_screening_matches_sql_when_high_volume_days_are_split(spark, sample_dir):
    df = screened_trades(read_table(spark, sample_dir, "ticks"), rows_per_task=40)
    rejected_df = df.filter("reason IS NOT NULL").select(
        *TRADES.names, *df.columns[-2:]
    )
    assert_rows(rejected_df, fetch_sql_rows(queries.screen_trades, sample_dir))


def test_screening_deduplicates_and_routes_trades_to_clean_or_quarantine(spark, folder):
    prices = [10.0, 1000.0, None, 10.5, 0.0, 9.0, 11.0, 8.9]
    trades = [
        dict(
            trade_id=n,
            ticker="A",
            traded_at=datetime(2024, 5, 2),
            price=price,
            shares=5 - n % 6,
        )
        for n, price in enumerate(prices)
    ]
    isolated_trade = dict(
        trades[1], trade_id=9, traded_at=datetime(2024, 5, 3), venue="X"
    )
    ticks_df = table(spark, TICKS, [*trades, *trades, isolated_trade])
    rejected_df = screen_trades(ticks_df, folder("clean"), folder("quarantine"))
    assert_rows(
        rejected_df.select("trade_id", "reference_price", "reason"),
        [
            (1, 10.0, "outlier"),
            (2, None, "bad_price"),
            (4, None, "bad_price"),
            (5, 10.0, "bad_shares"),
            (7, 10.0, "outlier"),
        ],
    )
    expected_clean_df = table(
        spark, TICKS, [trades[0], trades[3], trades[6], isolated_trade]
    )
    assert_rows(spark.read.parquet(folder("clean")), expected_clean_df)
