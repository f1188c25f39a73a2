"""Predefined analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barlake import defaults
from barlake.analytics import (
    backtest,
    correlation,
    min_variance,
    payroll,
    returns,
    series,
    value_at_risk,
    watchlists,
)
from barlake.sources.tables import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns for each symbol."""
    return returns.daily_returns(read_table(spark, data_dir, "bar_history"))


def symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, volatility and maximum drawdown for each symbol."""
    return returns.symbol_risk(read_table(spark, data_dir, "bar_history"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return returns.top_movers(read_table(spark, data_dir, "bar_history"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 20- and 50-bar simple and 20-bar exponential moving averages."""
    return series.moving_averages(read_table(spark, data_dir, "bar_history"))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover rules on each symbol, net of transaction costs."""
    return backtest.trend_backtest(read_table(spark, data_dir, "bar_history"))


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's adjusted close over every trading day in its date range."""
    return series.filled_closes(read_table(spark, data_dir, "bar_history"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's history into adjusted weekly and monthly bars."""
    return series.period_bars(read_table(spark, data_dir, "bar_history"))


def align_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each watchlist's bars for May by date, padding gaps as a multi-symbol download would."""
    return watchlists.align_watchlists(
        *_read_watchlists_and_history(spark, data_dir), defaults.AS_OF
    )


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index for each watchlist."""
    return watchlists.watchlist_returns(*_read_watchlists_and_history(spark, data_dir))


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watchlist's value at risk over ten trading days from 10,000 scenarios."""
    return value_at_risk.watchlist_value_at_risk(
        *_read_watchlists_and_history(spark, data_dir)
    )


def watchlist_min_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's minimum-variance weights, with an equal-weight benchmark."""
    return min_variance.watchlist_min_variance(
        *_read_watchlists_and_history(spark, data_dir)
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation for each pair of symbols that share a watchlist."""
    return correlation.watchlist_correlations(
        *_read_watchlists_and_history(spark, data_dir)
    )


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist symbols linked by highly correlated returns."""
    return correlation.comoving_groups(*_read_watchlists_and_history(spark, data_dir))


def team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and salary statistics per team and overall."""
    return payroll.team_payroll(read_table(spark, data_dir, "staff"))


def _read_watchlists_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "watchlists"), read_table(
        spark, data_dir, "bar_history"
    )
