import itertools
import math
import random
import statistics

import numpy as np
import pytest

from barlake.analytics.correlation import comoving_groups, watchlist_correlations
from barlake.analytics.series import moving_averages
from barlake.schemas import WATCHLISTS
from tests.builders import history, table
from tests.compare import assert_rows


def lists(spark, *watchlists):
    rows = [
        {"list_id": list_id, "slot": slot, "ticker": ticker}
        for list_id, tickers in enumerate(watchlists)
        for slot, ticker in enumerate(tickers, start=1)
    ]
    return table(spark, WATCHLISTS, rows)


def prices_from_log_returns(returns):
    return list(np.exp(np.cumsum([0.0, *returns])))


def random_walk(rng, days, drift=0.0, noise=0.02):
    return prices_from_log_returns([rng.gauss(drift, noise) for _ in range(days - 1)])


@pytest.mark.parametrize("span", [2, 20, 200])
def test_ema_matches_recursive_formula_over_long_history(spark, span):
    series = {
        "WALK": random_walk(random.Random(span), 9000),
        "CRASH": [1e200] * 3 + [1e-3] * 6000,
        "FLAT": [7.3] * 900,
        "ONE": [4.0],
    }
    actual = (
        moving_averages(history(spark, series), exponential=span)
        .orderBy("date")
        .toPandas()
    )
    alpha = 2 / (span + 1)
    for ticker, prices in series.items():
        expected = itertools.accumulate(
            prices, lambda ema, x: alpha * x + (1 - alpha) * ema
        )
        averages = actual[actual.ticker == ticker][f"ema_{span}"]
        assert list(averages) == pytest.approx(list(expected), rel=1e-11)


def daily_log_returns(prices):
    non_null = [(day, price) for day, price in enumerate(prices) if price is not None]
    return {
        day: math.log(curr / prev)
        for (_, prev), (day, curr) in itertools.pairwise(non_null)
    }


def brute_force_correlations(series, watchlists):
    returns = {ticker: daily_log_returns(prices) for ticker, prices in series.items()}
    for left, right in itertools.combinations(sorted(series), 2):
        n_lists = sum(left in tickers and right in tickers for tickers in watchlists)
        days = returns[left].keys() & returns[right].keys()
        if n_lists and len(days) >= 20:
            x, y = ([returns[ticker][day] for day in days] for ticker in (left, right))
            is_flat = len(set(x)) == 1 or len(set(y)) == 1
            yield left, right, n_lists, len(days), (
                None if is_flat else statistics.correlation(x, y)
            )


@pytest.mark.parametrize("block_size", [256, 3])
def test_correlations_match_brute_force_for_any_block_size(spark, block_size):
    rng = random.Random(0)
    series = {
        f"S{i}": [rng.choice([None, price, price]) for price in random_walk(rng, 49)]
        for i in range(12)
    }
    series |= {
        "FLAT": [5.0] * 49,
        "DOUBLING": [2.0**day for day in range(49)],
        "STEADY": random_walk(rng, 49, drift=0.05, noise=1e-7),
        "FLAT LATER": [1.0, 90.0, *[5.0] * 47],
        "LATE": [*[None] * 10, *random_walk(rng, 39)],
        "SHORT": [1.0, 2.0],
    }
    watchlists = [
        [*series, "UNKNOWN"],
        ["S1", "S2", "S1", None],
        ["S1"],
        ["S3", "S2", "S1", "LATE"],
    ]
    bars = history(spark, series)
    actual = watchlist_correlations(
        lists(spark, *watchlists), bars, block_size=block_size
    )
    assert_rows(actual, brute_force_correlations(series, watchlists))


@pytest.mark.parametrize("block_size", [256, 2])
def test_comoving_groups_are_transitive_across_watchlists(spark, block_size):
    """Return vectors are rotated in 30-degree steps, so only adjacent tickers share an edge."""
    basis_x, basis_y, basis_z = np.linalg.qr(
        np.random.default_rng(0).normal(size=(400, 3))
    )[0].T
    returns = {
        ticker: math.cos(step * math.pi / 6) * basis_x
        + math.sin(step * math.pi / 6) * basis_y
        for step, ticker in enumerate("FBDAEC")
    }
    isolated = {
        "TWIN": returns["F"],
        "ALONE": basis_z,
        "FLAT": 0 * basis_x,
        "STILL": 0 * basis_x,
    }
    series = {
        ticker: prices_from_log_returns(r) for ticker, r in (returns | isolated).items()
    }
    watchlists = [
        [*"FBDA", "ALONE", "FLAT", "STILL"],
        "AE",
        "EC",
        ["TWIN", "A", "UNKNOWN"],
    ]
    actual = comoving_groups(
        lists(spark, *watchlists), history(spark, series), block_size=block_size
    )
    grouped = [(ticker, "A", 6) for ticker in returns]
    assert_rows(actual, grouped + [(ticker, ticker, 1) for ticker in isolated])
