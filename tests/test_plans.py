"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from barlake.operators.filters import filter_by_watchlist
from barlake.operators.trades import daily_bars
from barlake.registry import discover_queries
from barlake.session import overridden
from barlake.sources.tables import read_table
from tests.builders import get_executed_plan

QUERIES = discover_queries()

EXPECTED_SHUFFLES = {
    "wide_to_long": 0,
    "union_price_sources": 0,
    "preview_prices": 0,
    "adjust_prices": 1,
    "bars_as_known": 1,
    "daily_bars": 2,
    "bar_revisions": 2,
    "symbol_risk": 2,
    "moving_averages": 2,
}


@pytest.fixture
def plan(spark, awkward_dir):
    def explain(name: str) -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            return get_executed_plan(QUERIES[name](spark, awkward_dir))

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_has_expected_shuffle_count(plan, name):
    assert plan(name).count("- Exchange ") == EXPECTED_SHUFFLES[name]


@pytest.mark.parametrize(
    ("name", "read"),
    [
        ("hit_ratio", "ReadSchema: struct<shares:bigint>"),
        (
            "daily_returns",
            "ReadSchema: struct<ticker:string,date:date,adj_close:double>",
        ),
        ("daily_returns", "GreaterThan(adj_close,0.0)"),
        (
            "trailing_period",
            "GreaterThan(date,2024-04-30), LessThanOrEqual(date,2024-05-31)",
        ),
        ("align_symbols", "In(ticker, "),
        ("provider_field_drift", "quotes:array<struct<label:string>>"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(plan, name, read):
    assert read in plan(name)


@pytest.mark.parametrize("name", ["daily_bars", "reconcile_ticks_with_bars"])
def test_trades_use_hash_aggregation(plan, name):
    physical_plan = plan(name)
    assert (
        "SortAggregate" not in physical_plan
        and "ObjectHashAggregate" not in physical_plan
    )


def test_top_movers_applies_partial_limit_before_shuffle(plan):
    assert "10, Partial" in plan("top_movers")


@pytest.mark.parametrize(
    "name",
    [
        "fetch_bars",
        "filled_closes",
        "missing_bar_ranges",
        "align_watchlists",
        "watchlist_freshness",
        "team_payroll",
        "market_model",
    ],
)
def test_large_table_queries_avoid_cross_joins_and_python_udfs(
    plan, no_broadcasts, name
):
    physical_plan = plan(name)
    for operator in ("Cartesian", "NestedLoop", "Python", "InArrow", "InPandas"):
        assert operator not in physical_plan


@pytest.mark.parametrize("name", ["dividend_factors", "watchlist_returns"])
def test_small_symbol_filter_is_applied_before_first_shuffle(plan, name):
    assert "LeftSemi" in get_scan_stage("bar_history", plan(name))


@pytest.mark.parametrize("name", ["dividend_factors", "watchlist_returns"])
def test_deduplicates_before_first_shuffle_even_without_broadcast(
    plan, no_broadcasts, name
):
    assert "HashAggregate" in get_scan_stage("bar_history", plan(name))


def test_watchlist_filter_is_pushed_below_bar_aggregation(spark, awkward_dir):
    ticks, watchlists = (
        read_table(spark, awkward_dir, name) for name in ("ticks", "watchlists")
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        physical_plan = get_executed_plan(
            filter_by_watchlist(daily_bars(ticks), watchlists)
        )
    assert "LeftSemi" in get_scan_stage("ticks", physical_plan)


def get_scan_stage(table_name: str, plan: str) -> str:
    """Return the plan operators between a table's first scan and the following shuffle."""
    return plan.split(f"{table_name}.parquet")[0].split("- Exchange ")[-1]
