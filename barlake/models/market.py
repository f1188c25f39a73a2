"""Single-index market model: regress each symbol's returns on market returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    try_divide,
    var_pop,
    when,
)

from barlake.operators.history import compute_log_returns


def market_model(
    history: DataFrame, market_symbol: str, min_days: int = 20
) -> DataFrame:
    """Fit an OLS regression of each symbol's log returns on those of `market_symbol`.

    All regressions are fitted in one aggregation. The estimates are null if the market return is
    constant. `r_squared` is also null if the symbol's return is constant.
    """
    market_returns = compute_log_returns(history.filter(col("ticker") == market_symbol))
    # Safe to broadcast: a single symbol has at most one return per calendar day.
    market_returns = broadcast(
        market_returns.select("date", col("log_return").alias("x"))
    )
    moments = (
        compute_log_returns(history)
        .withColumnRenamed("log_return", "y")
        .join(market_returns, "date")
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            covar_pop("x", "y").alias("covariance"),
            _variance("x").alias("variance_x"),
            _variance("y").alias("variance_y"),
        )
    )
    beta = try_divide("covariance", "variance_x")
    return moments.filter(col("days") >= min_days).select(
        "ticker",
        "days",
        (col("mean_y") - beta * col("mean_x")).alias("alpha"),
        beta.alias("beta"),
        (beta * try_divide("covariance", "variance_y")).alias("r_squared"),
    )


def _variance(column: str) -> Column:
    """Return the variance, or null for a constant column, where rounding could make it non-zero."""
    return when(F.min(column) < F.max(column), var_pop(column))
