"""Check risk factors against a dense SVD, and minimum-variance weights for optimality."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barlake.analytics.least_risk import min_variance_weights
from barlake.analytics.min_variance import watchlist_min_variance
from barlake.models.factors import compute_risk_factors, write_risk_factors
from barlake.schemas import WATCHLISTS
from barlake.sources.tables import read_table
from tests.builders import history


def daily_gross_returns(bars_df) -> pd.DataFrame:
    """Return each valid price divided by the previous valid price, as a date-by-ticker matrix."""
    pdf = bars_df.select("ticker", "date", "adj_close").toPandas().drop_duplicates()
    pdf = pdf[np.isfinite(pdf.adj_close) & (pdf.adj_close > 0)]
    prices = pdf.pivot(index="date", columns="ticker", values="adj_close").sort_index()
    return prices / prices.ffill().shift()


def assert_principal_components(bars_df, factors):
    returns = np.log(daily_gross_returns(bars_df))
    returns = (
        returns[returns.abs() <= 1].dropna(axis="columns", thresh=20).dropna(how="all")
    )
    centered_returns = (returns - returns.mean()).fillna(0)
    eigenvalues = np.linalg.svd(centered_returns, compute_uv=False) ** 2
    expected = [share for share in eigenvalues[:5] / eigenvalues.sum() if share > 1e-9]

    pdf = factors.loadings.toPandas()
    loadings = pdf.pivot(index="ticker", columns="factor", values="loading")
    scores = factors.values.toPandas().pivot(
        index="date", columns="factor", values="value"
    )
    assert list(loadings.columns) == list(range(1, len(expected) + 1))
    assert np.allclose(loadings.T @ loadings, np.eye(len(expected)), atol=1e-7)
    assert (loadings.sum() >= 0).all()
    assert np.allclose(scores, centered_returns @ loadings, atol=1e-9)
    assert list(pdf.groupby("factor").variance_share.max()) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("basis_cells", [1 << 20, 1])
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_factors_match_principal_components(spark, request, data, basis_cells):
    bars_df = read_table(spark, request.getfixturevalue(data), "bar_history")
    assert_principal_components(
        bars_df, compute_risk_factors(bars_df, basis_cells=basis_cells)
    )


def test_drops_factors_with_zero_explained_variance(spark, folder):
    prices = np.exp(np.cumsum(np.random.default_rng(0).normal(0, 0.02, 40)))
    series = {"A": prices, "SQUARED": prices**2, "FLAT": [3] * 40, "SHORT": prices[:20]}
    loadings_df = write_risk_factors(history(spark, series), folder("values"))
    assert [dtype for _, dtype in loadings_df.dtypes] == [
        "string",
        "int",
        "double",
        "double",
    ]
    actual = {row.ticker: row.loading for row in loadings_df.collect()}
    assert actual == pytest.approx(
        {"A": 1 / math.sqrt(5), "SQUARED": 2 / math.sqrt(5), "FLAT": 0}
    )
    assert spark.read.parquet(folder("values")).count() == 39
    assert compute_risk_factors(history(spark, {"FLAT": [3] * 40})).loadings.isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_weights_achieve_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    days = rng.integers(2, 12)
    returns = (rng.normal(size=(days, 6)) + rng.normal(size=(days, 1))) * rng.lognormal(
        0, 2, 6
    )
    returns[:, 5] = returns[:, 4]
    min_norm = math.inf
    for assets in (
        subset for size in range(1, 7) for subset in combinations(range(6), size)
    ):
        first = returns[:, assets[0]]
        others = returns[:, assets[1:]]
        coeffs = np.linalg.lstsq(first[:, None] - others, first)[0]
        if (coeffs >= 0).all() and coeffs.sum() <= 1:
            min_norm = min(
                min_norm, np.linalg.norm(first * (1 - coeffs.sum()) + others @ coeffs)
            )
    weights = min_variance_weights(returns)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.linalg.norm(returns @ weights) == pytest.approx(min_norm, abs=1e-9)


def assert_minimum_variance(lists_df, bars_df, result_df):
    returns = daily_gross_returns(bars_df) - 1
    eligible = set(returns.columns[(returns.count() >= 20) & (returns.abs().max() > 0)])
    members = defaultdict(set)
    for entry in lists_df.collect():
        members[entry.list_id] |= {entry.ticker} & eligible
    aligned = {
        key: returns[sorted(assets)].dropna()
        for key, assets in members.items()
        if assets
    }
    actual = dict(
        list(result_df.toPandas().set_index("ticker").sort_index().groupby("list_id"))
    )
    assert actual and set(actual) == {
        key for key, panel in aligned.items() if len(panel) >= 20
    }
    for list_id, pdf in actual.items():
        panel, annual_factor = aligned[list_id], math.sqrt(252)
        portfolio = panel @ pdf.weight
        assert pdf.weight.min() >= 0 and pdf.weight.sum() == pytest.approx(1, abs=1e-9)
        assert set(pdf.days) == {len(panel)}
        assert np.allclose(
            pdf.volatility, portfolio.std() * annual_factor, rtol=1e-9, atol=1e-9
        )
        assert np.allclose(
            pdf.equal_volatility, panel.mean(axis=1).std() * annual_factor, rtol=1e-9
        )
        # At the optimum, no asset's covariance with the portfolio is below the portfolio variance.
        min_covariance = min(panel[ticker].cov(portfolio) for ticker in panel)
        assert portfolio.var() <= max(1.0001 * min_covariance, 1e-15)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_computes_min_variance_weights_per_watchlist(spark, request, data):
    path = request.getfixturevalue(data)
    lists_df, bars_df = (
        read_table(spark, path, name) for name in ("watchlists", "bar_history")
    )
    assert_minimum_variance(
        lists_df, bars_df, watchlist_min_variance(lists_df, bars_df)
    )


def test_handles_watchlist_larger_than_candidate_limit_and_day_count(
    spark, no_broadcasts
):
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.01, (60, 30)) + rng.normal(0, 0.01, 30)
    series = {
        f"S{i}": np.cumprod(1 + asset_returns)
        for i, asset_returns in enumerate(returns)
    }
    series["HEDGE"] = np.cumprod(1 - 2 * returns[0])
    entries = [(1, slot, f"S{slot}") for slot in range(60)] + [
        (2, 1, "S0"),
        (2, 2, "HEDGE"),
    ]
    lists_df = spark.createDataFrame(entries, WATCHLISTS)
    bars_df = history(spark, series)
    result_df = watchlist_min_variance(lists_df, bars_df, candidates=12)
    assert_minimum_variance(lists_df, bars_df, result_df)
    hedged_weights = {
        row.ticker: row.weight for row in result_df.where("list_id = 2").collect()
    }
    assert hedged_weights == pytest.approx({"S0": 2 / 3, "HEDGE": 1 / 3})
