"""Long-only minimum-variance portfolio weights for each watchlist, from historical returns.

An optimal portfolio over n days needs at most n + 1 holdings, regardless of list size, so each task
solves over a bounded candidate set. The remaining members are then scored against that portfolio in
a distributed pass, and those with the lowest betas join the next candidate set. This repeats until
no member would reduce the variance. Nearly all lists fit in the first set and need one iteration.
"""

import math
from functools import partial

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.analytics import least_risk
from barlake.analytics.watchlists import list_members, watchlist_returns
from barlake.operators.conform import union_all
from barlake.operators.history import compute_price_growth
from barlake.operators.joins import filter_by_keys, skew_join
from barlake.operators.profiles import build_key_profile
from barlake.session import get_shuffle_partitions
from barlake.storage.scratch import (
    new_scratch_path,
    materialize,
    materialize_with_count,
)

# Pickle the module by value so executors don't need this package installed.
register_pickle_by_value(least_risk)

MIN_DAYS = 20
TRADING_DAYS = 252
MAX_CANDIDATES = 256

# The optimal volatility is bounded below by the current volatility times the lowest member beta.
_CONVERGENCE_BETA = 1 - 1e-5
_ZERO_RISK_TOLERANCE = 1e-7

_SERIES_PER_TASK = 20_000
_PORTFOLIO_SCHEMA = "list_id bigint, holdings array<struct<ticker string, weight double>>, mix array<double>"


def watchlist_min_variance(
    watchlists: DataFrame, history: DataFrame, candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Compute the minimum-variance `weight` of each member of each watchlist.

    Each row also has the list's `days`, annualized `volatility` and `equal_volatility`, the
    annualized volatility of the equal-weight portfolio.

    Members are the distinct tickers with at least 20 simple returns that are not all zero. Only
    days on which every member has a return are used, and a list needs at least 20 of them.
    `candidates`, the number of members added per iteration, affects only the computational cost.
    """
    series = _stored(_build_return_series(history, watchlists), "series")
    members = _stored(
        list_members(filter_by_keys(watchlists, series, "ticker")), "members"
    )
    list_stats = _stored(_find_common_days(members, history), "lists")
    portfolios = _optimize_portfolios(
        members.drop("slot"), series, list_stats, candidates
    )

    metrics = list_stats.join(portfolios, "list_id").select(
        "list_id",
        size("common").cast("bigint").alias("days"),
        "volatility",
        "equal_volatility",
    )
    member_metrics = skew_join(members, metrics, "list_id")
    member_weights = member_metrics.join(
        _explode_holdings(portfolios), ["list_id", "ticker"], "left"
    )
    columns = "list_id", "ticker", "days", "weight", "volatility", "equal_volatility"
    return member_weights.select(*columns).fillna({"weight": 0.0})


def _build_return_series(history: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Collect each eligible symbol's `days` and `returns` as parallel arrays sorted by date."""
    growth = compute_price_growth(history, only=watchlists).where(
        col("growth").isNotNull()
    )
    entry = struct(
        unix_date("date").alias("days"), (col("growth") - 1).alias("returns")
    )
    series = growth.groupBy("ticker").agg(
        sort_array(collect_list(entry)).alias("own"),
        bool_or(col("growth") != 1).alias("moves"),
    )
    eligible = series.where(col("moves") & (size("own") >= MIN_DAYS))
    return eligible.select("ticker", "own.days", "own.returns")


def _find_common_days(members: DataFrame, history: DataFrame) -> DataFrame:
    """Return each list's `common` days, `members` count and `equal_volatility`.

    Lists with fewer than `MIN_DAYS` common days are dropped.
    """
    list_sizes = members.groupBy("list_id").agg(F.count("*").alias("members"))
    complete_days = watchlist_returns(members, history).join(
        list_sizes, ["list_id", "members"]
    )
    list_stats = complete_days.groupBy("list_id", "members").agg(
        sort_array(collect_list(unix_date("date"))).alias("common"),
        (stddev_samp("day_growth") * math.sqrt(TRADING_DAYS)).alias("equal_volatility"),
    )
    return list_stats.where(size("common") >= MIN_DAYS)


def _optimize_portfolios(
    members: DataFrame, series: DataFrame, list_stats: DataFrame, max_candidates: int
) -> DataFrame:
    """Iteratively solve for each list's optimal `holdings` and their `volatility`."""

    def select_top_candidates(df: DataFrame, *order_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy("list_id").orderBy(*order_cols))
        top_ranked = df.withColumn("rank", rank).where(col("rank") <= max_candidates)
        return top_ranked.select("list_id", "ticker")

    def join_lists_and_series(df: DataFrame, list_data: DataFrame) -> DataFrame:
        for join_key, table in (("list_id", list_data), ("ticker", series)):
            profile = build_key_profile(members, join_key, _SERIES_PER_TASK)
            df = skew_join(
                df, table, join_key, rows_per_task=_SERIES_PER_TASK, profile=profile
            )
        return df

    spark = members.sparkSession
    volatility = col("volatility")
    # A list that stops improving has reached floating-point precision and also counts as converged.
    has_improved = volatility < col("before")
    may_improve = (
        (col("members") > max_candidates)
        & (volatility > _ZERO_RISK_TOLERANCE)
        & has_improved
    )
    pending = list_stats.withColumn("before", lit(math.inf))
    candidates = select_top_candidates(members, "ticker")
    converged = []
    while True:
        portfolios = _solve_weights(
            join_lists_and_series(candidates, pending.select("list_id")), pending
        )
        portfolios, count = materialize_with_count(
            portfolios, new_scratch_path(spark, "weighed"), may_improve
        )
        if count:
            unconverged = portfolios.where(may_improve).select(
                "list_id", "common", "mix"
            )
            betas = join_lists_and_series(members, unconverged).mapInArrow(
                least_risk.against_mix, "list_id bigint, ticker string, beta double"
            )
            new_candidates = select_top_candidates(
                betas.where(col("beta") < _CONVERGENCE_BETA), "beta", "ticker"
            )
            new_candidates, count = materialize_with_count(
                new_candidates, new_scratch_path(spark, "helpful")
            )
        if not count:
            return union_all([*converged, portfolios]).select(
                "list_id", "holdings", "volatility"
            )
        converged.append(portfolios.join(new_candidates, "list_id", "left_anti"))
        pending = portfolios.join(new_candidates, "list_id", "left_semi").withColumn(
            "before", volatility
        )
        candidates = (
            _explode_holdings(pending).drop("weight").union(new_candidates).distinct()
        )


def _solve_weights(candidates: DataFrame, list_stats: DataFrame) -> DataFrame:
    list_stats = list_stats.select("list_id", "members", "common", "before")
    candidate_array = sort_array(collect_list(struct("ticker", "days", "returns")))
    schema = StructType.fromDDL(_PORTFOLIO_SCHEMA)
    # Set the partition count explicitly: each list needs far more compute than its size suggests.
    return (
        candidates.repartition(
            get_shuffle_partitions(list_stats.sparkSession), "list_id"
        )
        .groupBy("list_id")
        .agg(candidate_array.alias("candidates"))
        .join(list_stats, "list_id")
        .mapInArrow(
            partial(least_risk.weigh_candidates, to_arrow_schema(schema)), schema
        )
        .withColumn("volatility", _annualized_volatility(col("mix")))
        .join(list_stats, "list_id")
    )


def _annualized_volatility(centered_returns: Column) -> Column:
    sum_sq = aggregate(centered_returns, lit(0.0), lambda acc, x: acc + x * x)
    return sqrt(TRADING_DAYS * sum_sq / (size(centered_returns) - 1))


def _explode_holdings(portfolios: DataFrame) -> DataFrame:
    return portfolios.select("list_id", inline("holdings"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    return materialize(df, new_scratch_path(df.sparkSession, label))
