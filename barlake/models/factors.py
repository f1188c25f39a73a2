"""Market risk factors from principal component analysis (PCA) of daily returns.

The number of symbols is unbounded, but the number of days is limited by the calendar, so the
components are computed along the date dimension using subspace iteration. In each iteration, tasks
multiply their symbols' series by a basis of daily vectors, and only that basis is collected to the
driver. Its width is set by a fixed cell budget, so a few years of history converge in one iteration.
"""

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    collect_list,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    unix_date,
)

from barlake.models import factor_blocks
from barlake.operators.history import compute_log_returns
from barlake.storage.scratch import new_scratch_path, materialize

log = logging.getLogger(__name__)

# Pickle the module by value so executors do not need this package installed.
register_pickle_by_value(factor_blocks)

NUM_FACTORS = 5
MIN_RETURNS = 20
BASIS_CELLS = 1 << 20

# Larger absolute log returns are treated as data errors, such as a price in the wrong unit.
MAX_RETURN = 1.0
MIN_VARIANCE_SHARE = 1e-9

_RESIDUAL_TOLERANCE = 1e-4
_MAX_ITERATIONS = 300

_LOADINGS_SCHEMA = "ticker string, factor int, loading double, variance_share double"
_VALUES_SCHEMA = "date date, factor int, value double"


class RiskFactors(NamedTuple):
    """PCA result, with `loadings` keyed by (ticker, factor) and `values` by (date, factor)."""

    loadings: DataFrame
    values: DataFrame


def compute_risk_factors(
    history: DataFrame, num_factors: int = NUM_FACTORS, basis_cells: int = BASIS_CELLS
) -> RiskFactors:
    """Compute the top principal components of log returns, centered per symbol and unscaled.

    Symbols need at least 20 returns, and missing days count as zero deviation. Factors are numbered
    from 1. The `loading` vectors are orthonormal, and each has a non-negative sum. A factor's `value`
    is the loading-weighted sum of deviations, and its `variance_share` is the explained variance
    ratio. Factors with negligible explained variance are dropped.
    """
    spark = history.sparkSession
    series = materialize(
        _center_returns(history), new_scratch_path(spark, "deviations")
    )
    daily_stats = (
        series.select(inline(arrays_zip("days", "deviations")))
        .groupBy("days")
        .agg(F.sum("deviations"), F.sum(F.col("deviations") ** 2))
    )
    days, sums, sum_squares = (
        col.to_numpy() for col in daily_stats.toArrow().sort_by("days").columns
    )
    if not (total_sum_squares := sum_squares.sum()):
        return RiskFactors(
            *(
                spark.createDataFrame([], schema)
                for schema in (_LOADINGS_SCHEMA, _VALUES_SCHEMA)
            )
        )

    directions, values = _compute_principal_components(
        series, days, total_sum_squares, num_factors, basis_cells
    )
    signs = np.where(sums @ directions < 0, -1, 1)
    directions = directions * signs
    values = values * signs
    variance_shares = np.square(values).sum(axis=0) / total_sum_squares

    project = partial(factor_blocks.project, days, directions)
    projected = series.mapInArrow(project, "ticker string, loadings array<double>")
    loadings = projected.select("ticker", posexplode("loadings")).select(
        "ticker", F.col("pos") + 1, "col", lit(variance_shares)[F.col("pos")]
    )
    day_idx, factor_idx = np.indices(values.shape, np.int32).reshape(2, -1)
    dates = pa.array(days[day_idx]).cast(pa.date32())
    daily_values = pa.table(
        {"date": dates, "factor": factor_idx + 1, "value": values.ravel()}
    )
    loading_columns = "ticker", "factor", "loading", "variance_share"
    return RiskFactors(
        loadings.toDF(*loading_columns), spark.createDataFrame(daily_values)
    )


def write_risk_factors(
    history: DataFrame, output_path: str, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Write the daily factor values to a new Parquet directory and return the loadings."""
    risk_factors = compute_risk_factors(history, num_factors)
    risk_factors.values.coalesce(1).write.parquet(output_path)
    return risk_factors.loadings


def _center_returns(history: DataFrame) -> DataFrame:
    """Return parallel arrays of `days` and mean-centered returns (`deviations`) per ticker."""
    returns = compute_log_returns(history).filter(F.abs("log_return") <= MAX_RETURN)
    entries = collect_list(struct(unix_date("date").alias("days"), "log_return"))
    series = returns.groupBy("ticker").agg(
        entries.alias("own"), avg("log_return").alias("mean")
    )
    deviations = transform("own.log_return", lambda value: value - F.col("mean"))
    eligible_series = series.filter(size("own") >= MIN_RETURNS)
    return eligible_series.select("ticker", "own.days", deviations.alias("deviations"))


def _compute_principal_components(
    series: DataFrame,
    days: np.ndarray,
    total_sum_squares: float,
    num_factors: int,
    basis_cells: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the series-to-loadings projection and the factor values, both shaped (days, factors)."""
    basis_width = min(len(days), max(basis_cells // len(days), 4 * num_factors))
    product = np.random.default_rng(0).standard_normal((len(days), basis_width))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = _multiply_by_covariance(series, days, basis)
        variances, rotation = np.linalg.eigh(basis.T @ product)
        top_indices = np.flatnonzero(
            variances > MIN_VARIANCE_SHARE * total_sum_squares
        )[::-1][:num_factors]
        variances = variances[top_indices]
        rotation = rotation[:, top_indices]
        directions = basis @ rotation
        values = product @ rotation
        residual = np.max(
            np.linalg.norm(values / variances - directions, axis=0), initial=0
        )
        if residual <= _RESIDUAL_TOLERANCE:
            break
    else:
        log.warning(
            "factors of nearly equal weight stay mixed, by a residual of %.1e", residual
        )
    return directions / np.sqrt(variances), values / np.sqrt(variances)


def _multiply_by_covariance(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    schema = "strip bigint, sums array<double>"
    partial_products = series.mapInArrow(
        partial(factor_blocks.covariance_times, days, basis), schema
    )
    strips = (
        partial_products.groupBy("strip")
        .applyInArrow(factor_blocks.add_strips, schema)
        .toArrow()
    )
    sums = strips.sort_by("strip")["sums"].combine_chunks()
    return sums.flatten().to_numpy().reshape(basis.shape)
