"""Tests for backtests, portfolio levels and value at risk, on data small enough to check by hand."""

import itertools
import math
from datetime import date

import numpy as np
import pytest

from barlake.analytics.backtest import trend_backtest
from barlake.analytics.value_at_risk import watchlist_value_at_risk
from barlake.analytics.watchlists import align_watchlists, watchlist_returns
from barlake.schemas import WATCHLISTS
from tests.builders import history, table
from tests.compare import assert_rows


def create_watchlist_df(spark, *tickers):
    entries = [
        {"list_id": -7, "slot": n, "ticker": t} for n, t in enumerate(tickers, 1)
    ]
    return table(spark, WATCHLISTS, entries)


def test_backtest_lags_signals_by_two_bars_and_charges_cost_per_entry(spark):
    # Windows (1, 2) signal on every price increase. A's last two signals are too late to trade.
    bars = history(
        spark, {"A": [1, 2, 4, 2, 6, 3, 9, 18], "FLAT": [0.1] * 4, "SHORT": [1, 2, 3]}
    )
    expected = [
        ("A", 1, 2, 3, 2, (2 / 4) * (6 / 2) * (9 / 3) * 0.9**2, 18 / 4),
        ("FLAT", 1, 2, 0, 0, 1.0, 1.0),
    ]
    assert_rows(trend_backtest(bars.union(bars), [(1, 2), (1, 2)], cost=0.1), expected)


def test_daily_return_excludes_symbols_with_missing_price(spark):
    bars = history(spark, {"A": [10, 20, 10], "B": [10, None, 30]})
    expected = [
        (-7, date(2024, 1, 2), 1, 2.0, 200.0),
        (-7, date(2024, 1, 3), 2, 1.75, 350.0),
    ]
    assert_rows(
        watchlist_returns(create_watchlist_df(spark, "A", "B", "A"), bars), expected
    )


def test_alignment_pads_gaps_on_dates_of_other_watchlist_symbols(spark):
    bars = history(spark, {"A": [1, None], "B": [None, 2], "UNLISTED": [3, 3, 3]})
    aligned_df = align_watchlists(
        create_watchlist_df(spark, "B", "A", "B"), bars, date(2024, 1, 31)
    )
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert_rows(
        aligned_df.select("slot", "date", "close", "padded"),
        [(1, first_day, None, True), (1, second_day, 2.0, False)]
        + [(2, first_day, 1.0, False), (2, second_day, None, True)],
    )


def test_value_at_risk_approximates_exact_loss_quantiles(spark):
    gross_returns = np.random.default_rng(5).uniform(0.9, 1.1, 20)
    bars = history(spark, {"A": np.cumprod([1, *gross_returns])})
    watchlists = create_watchlist_df(spark, "A")
    (risk,) = watchlist_value_at_risk(watchlists, bars, horizon=3, seed=4).collect()
    losses = [
        1 - math.prod(scenario)
        for scenario in itertools.product(gross_returns, repeat=3)
    ]
    low_95, high_95, low_99, high_99 = np.quantile(losses, (0.935, 0.965, 0.983, 0.996))
    assert (
        risk.days == 20
        and low_95 < risk.var_95 < high_95
        and low_99 < risk.var_99 < high_99
    )

    shuffled_df = bars.union(bars).repartition(5, "close")
    assert_rows(
        watchlist_value_at_risk(watchlists, shuffled_df, horizon=3, seed=4), [risk]
    )


def test_value_at_risk_requires_twenty_days_and_can_be_negative(spark):
    bars = history(spark, {"A": [2**day for day in range(21)], "B": [1] * 20})
    assert_rows(
        watchlist_value_at_risk(create_watchlist_df(spark, "A"), bars),
        [(-7, 20, -1023.0, -1023.0)],
    )
    assert watchlist_value_at_risk(create_watchlist_df(spark, "B"), bars).isEmpty()
    with pytest.raises(ValueError):
        watchlist_value_at_risk(create_watchlist_df(spark, "A"), bars, scenarios=0)
