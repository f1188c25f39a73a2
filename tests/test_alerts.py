"""Test price alerts with late-arriving trades, stock splits and interrupted batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from barlake.schemas import CORPORATE_ACTIONS, TICKS, WATCHLISTS
from barlake.streaming.alerts import stream_price_alerts
from tests.builders import history, table
from tests.compare import assert_rows
from tests.crashes import killed


def test_late_trade_updates_alerts_after_crash_recovery(spark, folder):
    watchlists = spark.createDataFrame(
        [(1, 1, "A"), (1, 2, "A"), (2, 1, "A")], WATCHLISTS
    )
    closes = history(spark, {"A": [100, 200]})
    split = {
        "action_id": 1,
        "ticker": "A",
        "ex_date": date(2024, 1, 9),
        "kind": "split",
    }
    inputs = (
        folder("landing"),
        watchlists,
        closes,
        table(spark, CORPORATE_ACTIONS, [split]),
    )

    def run_stream(*trades):
        rows = [
            dict(
                trade_id=trade_id,
                ticker="A",
                traded_at=datetime(2024, 1, day, hour),
                price=price,
            )
            for trade_id, day, hour, price in trades
        ]
        table(spark, TICKS, rows).write.mode("append").parquet(folder("landing"))
        alerts = stream_price_alerts(
            spark, *inputs, folder("alerts"), folder("checkpoint")
        )
        return alerts.select("list_id", "direction", "trade_id", "previous_close")

    def repeat_per_watchlist(*alerts):
        return [(list_id, *alert) for list_id in (1, 2) for alert in alerts]

    # Trade 1 has no previous close, 2 is exactly at the threshold and 5 is on the split ex-date.
    initial = run_stream(
        (1, 1, 9, 9.0),
        (2, 2, 9, 105.0),
        (3, 2, 12, 106.0),
        (4, 8, 9, 9.0),
        (5, 9, 9, 9.0),
    )
    assert_rows(initial, repeat_per_watchlist(("up", 3, 100.0), ("down", 4, 200.0)))
    with killed("while moving files"), pytest.raises(StreamingQueryException):
        run_stream((6, 2, 10, 107.0))
    assert_rows(
        run_stream((3, 2, 12, 106.0)),
        repeat_per_watchlist(("up", 6, 100.0), ("down", 4, 200.0)),
    )
