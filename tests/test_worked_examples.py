"""Tests for audit and repair edge cases against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

from barlake.analytics.series import filled_closes
from barlake.audit.bars import missing_bar_ranges
from barlake.audit.loads import load_changes, rescaled_symbols
from barlake.audit.revisions import bar_revisions, bars_as_known
from barlake.corporate.actions import (
    adjustment_mismatches,
    dividend_factors,
    repair_stale_splits,
)
from barlake.schemas import CORPORATE_ACTIONS, HISTORY, LANDED_BARS
from tests.builders import FIRST_DAY, bar, history, table
from tests.compare import assert_rows

NAN = math.nan


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def landed(spark, loads: dict[int, dict[int, float | None]]):
    """Build one ticker's landed bars from {load_id: {day_of_may: close}}, duplicating each row."""
    rows = [
        bar("A", f"2024-05-{day_of_month:02}", close, load_id=load_id)
        for load_id, closes in loads.items()
        for day_of_month, close in closes.items()
    ]
    return table(spark, LANDED_BARS, rows * 2)


def test_bars_outside_load_window_are_not_counted_as_withdrawn(spark):
    loads = {
        1: {1: 1.0, 2: NAN, 3: 3.0, 4: 4.0, 5: None},
        4: {2: NAN, 4: 9.0, 5: None, 6: 6.0},
    }
    columns = (
        "load_id",
        "previous_load_id",
        "added",
        "changed",
        "unchanged",
        "withdrawn",
    )
    changes_df = load_changes(landed(spark, loads)).select(*columns)
    assert_rows(changes_df, [(1, None, 5, 0, 0, 0), (4, 1, 1, 1, 2, 1)])


def test_rescale_factor_is_median_ratio_and_requires_three_shared_days(spark):
    loads = {
        1: {1: 8.0, 2: 8.0, 3: 8.0, 4: 8.0, 5: 8.0},
        2: {1: 2.0, 2: 4.0, 3: 6.0, 4: 800.0, 5: 0.0},
        3: {1: 20.0, 2: 40.0, 3: NAN},
    }
    columns = "load_id", "previous_load_id", "shared_days", "factor"
    assert_rows(
        rescaled_symbols(landed(spark, loads)).select(*columns), [(2, 1, 4, 0.625)]
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    loads = {
        1: {1: 5.0},
        2: {2: 7.0},
        3: {1: 5.0},
        4: {1: NAN},
        5: {1: NAN},
        6: {1: 5.0},
    }
    versions_df = bar_revisions(landed(spark, loads)).filter("date = '2024-05-01'")
    assert_rows(
        versions_df.select("version", "from_load_id", "to_load_id", "loads", "close"),
        [(1, 1, 4, 2, 5.0), (2, 4, 6, 2, NAN), (3, 6, None, 1, 5.0)],
    )


def test_point_in_time_bars_filter_by_landing_time_and_use_highest_load_id(spark):
    cutoff = datetime(2024, 5, 15, 12)
    after_cutoff = cutoff + timedelta(microseconds=1)
    records = [
        ("LATE OLD LOAD", 2, 1.0, cutoff),
        ("LATE OLD LOAD", 1, 9.0, after_cutoff),
        ("REVISED", 1, None, cutoff),
        ("REVISED", 2, 3.0, after_cutoff),
        ("RESTORED", 1, 4.0, cutoff),
        ("RESTORED", 2, 5.0, after_cutoff),
        ("RESTORED", 3, 4.0, after_cutoff),
        ("UNKNOWN", 1, 6.0, after_cutoff),
    ]
    rows = [
        bar(t, "2024-05-01", close, load_id=n, landed_at=ts)
        for t, n, close, ts in records
    ]
    snapshot_df = bars_as_known(table(spark, LANDED_BARS, rows), cutoff)
    assert_rows(
        snapshot_df.select("ticker", "load_id", "close", "revised_later"),
        [
            ("LATE OLD LOAD", 2, 1.0, False),
            ("REVISED", 1, None, True),
            ("RESTORED", 1, 4.0, False),
        ],
    )


def test_gaps_and_staleness_count_trading_days_only(spark):
    # Day 3 is a non-trading day. A zero close is not a gap, but is invalid for forward filling.
    bars_df = history(
        spark,
        {
            "FULL": [1, 1, 1, None, 1, 1, 1, 1],
            "THIN": [None, 2, NAN, None, None, 0, 3, None],
        },
    )
    gaps_df = missing_bar_ranges(bars_df).select(
        "ticker", "first_missing", "last_missing", "days"
    )
    assert_rows(gaps_df, [("THIN", day(2), day(4), 2)])
    filled_df = filled_closes(bars_df).filter("ticker = 'THIN'")
    assert_rows(
        filled_df.select("date", "price", "source_date", "days_stale"),
        [
            *(
                (day(offset), 2.0, day(1), stale)
                for stale, offset in enumerate((1, 2, 4, 5))
            ),
            (day(6), 3.0, day(6), 0),
        ],
    )


def test_dividend_factor_uses_latest_announcement_and_last_valid_prior_close(spark):
    announcements = [(1, 0, 1.0), (2, 3, 9.0), (3, 3, 2.0), (4, 4, 20.0), (5, 90, 5.0)]
    actions = [
        {
            "action_id": n,
            "ticker": "A",
            "ex_date": day(offset),
            "kind": "dividend",
            "amount": amount,
        }
        for n, offset, amount in announcements
    ]
    bars_df = history(spark, {"A": [8, 10, 0, 20, 25]})
    factors_df = dividend_factors(table(spark, CORPORATE_ACTIONS, actions * 2), bars_df)
    assert_rows(
        factors_df.select("action_id", "prior_date", "prior_close", "factor"),
        [(1, None, None, None), (3, day(1), 10.0, 0.8), (4, day(3), 20.0, None)]
        + [(5, day(4), 25.0, 0.8)],
    )


def test_stale_bar_is_adjusted_for_splits_between_its_load_and_latest_load(spark):
    # The May 10 split is corrected, May 12 is withdrawn, and May 25 is not yet effective.
    splits = [
        (1, 10, 3.0),
        (2, 10, 2.0),
        (3, 12, 4.0),
        (4, 12, 0.0),
        (5, 15, 5.0),
        (6, 25, 7.0),
    ]
    actions = [
        {
            "action_id": n,
            "ticker": "A",
            "ex_date": date(2024, 5, ex_day),
            "kind": "split",
            "ratio": ratio,
        }
        for n, ex_day, ratio in splits
    ]
    load_runs = [(1, date(2024, 5, 3)), (2, date(2024, 5, 10)), (3, date(2024, 5, 20))]
    repaired_df = repair_stale_splits(
        landed(spark, {1: {1: 100.0, 2: 110.0}, 2: {2: 55.0}, 3: {3: 12.0}}),
        spark.createDataFrame(load_runs, "load_id bigint, as_of date"),
        table(spark, CORPORATE_ACTIONS, actions * 2),
    )
    assert_rows(
        repaired_df.select("load_id", "open", "close", "volume", "factor"),
        [
            (1, 10.0, 10.0, 100, 10.0),
            (2, 11.0, 11.0, 100, 5.0),
            (3, 12.0, 12.0, 100, 1.0),
        ],
    )


def test_adjustment_steps_are_reconciled_with_actions_since_previous_bar(spark):
    # Only the day 1 split is applied as announced. The day 4 split has no bar on its ex-date.
    adj_closes = {0: 0.5, 1: 1.0, 2: 1.0, 3: 2.0, 5: 10.0}
    bars = [
        bar("A", day(offset), 10.0, adj_close=price)
        for offset, price in adj_closes.items()
    ]
    actions = [
        {
            "action_id": 1,
            "ticker": "A",
            "ex_date": day(1),
            "kind": "split",
            "ratio": 2.0,
        },
        {
            "action_id": 2,
            "ticker": "A",
            "ex_date": day(2),
            "kind": "dividend",
            "amount": 2.0,
        },
        {
            "action_id": 3,
            "ticker": "A",
            "ex_date": day(4),
            "kind": "split",
            "ratio": 4.0,
        },
    ]
    mismatches_df = adjustment_mismatches(
        table(spark, HISTORY, bars * 2), table(spark, CORPORATE_ACTIONS, actions * 2)
    )
    step_exprs = "round(provider_step, 9)", "round(expected_step, 9)"
    assert_rows(
        mismatches_df.selectExpr("previous_date", "date", *step_exprs, "finding"),
        [
            (day(1), day(2), 1.0, 1.25, "not_applied"),
            (day(2), day(3), 2.0, 1.0, "unannounced"),
            (day(3), day(5), 5.0, 4.0, "wrong_size"),
        ],
    )
