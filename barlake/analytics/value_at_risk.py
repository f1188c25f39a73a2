"""Watchlist value at risk (VaR), estimated by bootstrapping historical daily returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from barlake.analytics.watchlists import watchlist_returns
from barlake.session import get_shuffle_partitions

HORIZON = 10
SCENARIOS = 10_000
MIN_DAYS = 20


def watchlist_value_at_risk(
    watchlists: DataFrame,
    history: DataFrame,
    horizon: int = HORIZON,
    scenarios: int = SCENARIOS,
    seed: int = 0,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Estimate each watchlist's 95% and 99% VaR as a fraction of portfolio value.

    Each list is treated as an equal-weight portfolio and needs at least `min_days` daily returns.
    A scenario compounds `horizon` of them, sampled with replacement. The random generator is seeded
    only by `seed` and the list ID, so sampling is deterministic across input order and task retries.

    Member returns are averaged first, so a task receives one value per list and day regardless of
    list size. Scenarios are generated and reduced within the task and never materialized as rows.
    """
    if horizon < 1 or scenarios < 1:
        raise ValueError("the horizon and the number of scenarios must be at least 1")

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            var_estimates = np.empty((2, len(batch)))
            for row_idx, (list_id, growth_factors) in enumerate(
                zip(batch["list_id"], batch["growths"])
            ):
                rng = np.random.default_rng([seed % 2**64, list_id.as_py() % 2**64])
                historical_growth = growth_factors.values.to_numpy()
                portfolio_values = np.ones(scenarios)
                for _ in range(horizon):
                    portfolio_values *= rng.choice(historical_growth, scenarios)
                var_estimates[:, row_idx] = np.quantile(
                    1 - portfolio_values, (0.95, 0.99), method="inverted_cdf"
                )
            columns = [batch["list_id"], batch["days"], *var_estimates]
            yield pa.record_batch(
                columns, names=["list_id", "days", "var_95", "var_99"]
            )

    daily_growth = watchlist_returns(watchlists, history).select(
        "list_id", "date", "day_growth"
    )
    growth_series = sort_array(collect_list(struct("date", "day_growth")))["day_growth"]
    # Set the partition count explicitly: each list needs far more compute than its size suggests.
    list_series = (
        daily_growth.repartition(
            get_shuffle_partitions(history.sparkSession), "list_id"
        )
        .groupBy("list_id")
        .agg(count("*").alias("days"), growth_series.alias("growths"))
        .filter(col("days") >= min_days)
    )
    return list_series.mapInArrow(
        simulate, "list_id bigint, days bigint, var_95 double, var_99 double"
    )
