"""Rake cells when one dimension, such as a per-site source, has much higher cardinality.

The cells are materialized once, with one row per key of that wide dimension. A *group* is a
combination of values of the other, narrow dimensions. Given the group exponents, a task solves for
each wide key's factor exactly, so those factors need not be stored between sweeps. Each sweep is
therefore a single scan that shuffles no cells, writes nothing and returns one sum per group.

The narrow factors are scaled one dimension at a time from those sums, and the sweeps use Anderson
acceleration; see Anderson, "Iterative Procedures for Nonlinear Integral Equations" (1965).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

LOG_FACTOR_LIMIT = 50.0
MAX_SWEEPS = 1000
TOLERANCE = 1e-9

# Raking has stalled if, after this many sweeps, more than this fraction of the residual remains.
_STALL_SWEEPS, _STALL_SHARE = 5, 0.999

# Anderson acceleration: the history size in sweeps, and the maximum change to any log factor.
_MEMORY, _LONGEST_LEAP = 12, 2.0
_ROUNDING_TOLERANCE = 1e-13

# Sentinel group id that carries the objective term in a sweep's sums.
_OBJECTIVE_KEY = -1


class SweepResult(NamedTuple):
    """The tokens `sampled` per group, and the wide dimension's contribution to the objective.

    The objective is the dual of the sample's relative entropy. Scaling steps never decrease it.
    """

    sampled: np.ndarray
    objective: float


def group_by_wide_key(cells: DataFrame) -> DataFrame:
    """Aggregate (`key`, `group`, `n_tokens`) rows into each wide key's `cells` and token `supply`.

    Each output row has at most one cell per group, regardless of the key's document count.
    """
    tokens = col("n_tokens").cast("double").alias("tokens")
    cell_list = collect_list(struct("group", tokens))
    return cells.groupBy("key").agg(
        cell_list.alias("cells"), F.sum(tokens).alias("supply")
    )


class WideCells:
    """The materialized output of `group_by_wide_key`, plus each key's `quota`."""

    def __init__(self, rows: DataFrame):
        self._rows = rows.select("key", "cells", "quota")

    def sweep(self, exponents: np.ndarray) -> SweepResult:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(exponents) + 1)
            for block in map(Block.of, batches):
                sampled, objective = block.sweep(exponents)
                sums += np.append(objective, sampled)
            nonzero = np.flatnonzero(sums)
            yield pa.record_batch(
                {"group": nonzero + _OBJECTIVE_KEY, "total": sums[nonzero]}
            )

        partial_sums = self._rows.drop("key").mapInArrow(
            sum_partition, "group bigint, total double"
        )
        totals = partial_sums.groupBy("group").sum("total").toArrow()
        groups, amounts = (column.to_numpy() for column in totals.columns)
        sums = np.bincount(groups - _OBJECTIVE_KEY, amounts, len(exponents) + 1)
        return SweepResult(sums[1:], sums[0])

    def fitted(
        self, fit_exponents: np.ndarray, eval_exponents: np.ndarray
    ) -> DataFrame:
        """Fit each key's `log_factor` to `fit_exponents` and get `sampled` at `eval_exponents`."""

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                factors, sampled = Block.of(batch).fitted(fit_exponents, eval_exponents)
                columns = {
                    "key": batch["key"],
                    "log_factor": factors,
                    "sampled": sampled,
                }
                yield pa.record_batch(columns)

        return self._rows.mapInArrow(
            fit, "key string, log_factor double, sampled double"
        )


class Block(NamedTuple):
    """The quotas for a batch of wide keys, and each cell's key index, group and token count."""

    quotas: np.ndarray
    values: np.ndarray
    groups: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Block":
        key_indices = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
        )
        fields = (field.to_numpy() for field in batch["cells"].flatten().flatten())
        return cls(batch["quota"].to_numpy(), key_indices, *fields)

    def by_value(self, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(self.values, amounts, len(self.quotas))

    def exponents(
        self, group_exponents: np.ndarray, log_factors: np.ndarray
    ) -> np.ndarray:
        return group_exponents[self.groups] + log_factors[self.values]

    def sampled(self, exponents: np.ndarray) -> np.ndarray:
        return self.tokens * np.exp(np.minimum(exponents, 0))

    def log_factors(self, group_exponents: np.ndarray) -> np.ndarray:
        """Solve for the log factor that meets each key's quota.

        Cells saturate at a sampling probability of 1, and the other cells cover the shortfall.
        """
        weights = np.exp(group_exponents)[self.groups]
        saturated = np.zeros(len(weights), bool)
        factors = np.zeros(len(self.quotas))
        while True:
            shortfall = self.quotas - self.by_value(self.tokens * saturated)
            available = self.by_value(self.tokens * weights * ~saturated)
            required = np.divide(
                shortfall, available, out=factors.copy(), where=available > 0
            )
            factors = np.maximum(factors, required)
            next_saturated = weights * factors[self.values] >= 1
            if (next_saturated == saturated).all():
                return np.log(np.maximum(factors, np.finfo(float).tiny))
            saturated = next_saturated

    def fitted(
        self, fit_exponents: np.ndarray, eval_exponents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        factors = self.log_factors(fit_exponents)
        return factors, self.by_value(
            self.sampled(self.exponents(eval_exponents, factors))
        )

    def sweep(self, group_exponents: np.ndarray) -> SweepResult:
        factors = self.log_factors(group_exponents)
        exponents = self.exponents(group_exponents, factors)
        sampled = self.sampled(exponents)
        cost = sampled + self.tokens * np.maximum(exponents, 0)
        group_totals = np.bincount(self.groups, sampled, len(group_exponents))
        return SweepResult(group_totals, (self.quotas * factors).sum() - cost.sum())


def has_stalled(residuals: list[float]) -> bool:
    """Return whether the per-sweep residuals (off-target tokens) have stopped decreasing."""
    earlier = residuals[:-_STALL_SWEEPS]
    return bool(earlier) and residuals[-1] > _STALL_SHARE * earlier[-1]


def rake_narrow(
    sweep: Callable[[np.ndarray], SweepResult],
    memberships: np.ndarray,
    quotas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Rake the narrow dimensions and return their log factors before and after the last scaling.

    The values of all narrow dimensions share one index space. `memberships` has one row per
    dimension, in scaling order, holding each group's value index. The two results differ only if
    quotas conflict. Extrapolations that lower the objective are rolled back to preserve convergence.
    """
    factors = before = after = np.zeros(len(quotas))
    last_objective = -np.inf
    history = []
    residuals = []
    for _ in range(MAX_SWEEPS):
        sampled, objective = sweep(factors[memberships].sum(axis=0))
        objective += quotas @ factors
        if (
            len(history) > 1
            and objective < last_objective - _ROUNDING_TOLERANCE * quotas.sum()
        ):
            factors, history = after, history[-1:]
            continue
        step, residual = _compute_scaling_steps(sampled, memberships, quotas)
        last_objective = objective
        before = factors
        after = factors + step
        residuals.append(residual)
        if np.abs(step).max(initial=0) < TOLERANCE or _has_plateaued(residuals):
            break
        history = [*history[-_MEMORY:], (after, step)]
        factors = after + _compute_anderson_step(
            *map(np.array, zip(*history)), np.sqrt(quotas)
        )
        factors = factors.clip(-LOG_FACTOR_LIMIT, LOG_FACTOR_LIMIT)
    return before, after


def _compute_scaling_steps(
    sampled: np.ndarray, memberships: np.ndarray, quotas: np.ndarray
) -> tuple:
    """Return the log steps that fit each narrow dimension in turn, and the residual in tokens."""
    step, residual = np.zeros(len(quotas)), 0.0
    for value_indices in memberships:
        marginals = np.bincount(value_indices, sampled, len(quotas))
        is_active = (marginals > 0) & (quotas > 0)
        step[is_active] = np.log(quotas[is_active] / marginals[is_active])
        residual += np.abs(marginals - quotas)[is_active].sum()
        sampled = sampled * np.exp(step[value_indices])
    return step, residual


def _compute_anderson_step(
    iterates: np.ndarray, steps: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a capped update from the last iterate toward the mix with the smallest weighted step."""
    step_diffs = (np.diff(steps, axis=0) * weights).T
    coefficients = np.linalg.lstsq(step_diffs, steps[-1] * weights, rcond=1e-8)[0]
    update = -coefficients @ np.diff(iterates, axis=0)
    return update / max(1, np.abs(update).max() / _LONGEST_LEAP)


def _has_plateaued(residuals: list[float]) -> bool:
    """Like `has_stalled`, but for accelerated sweeps, whose residuals may rise temporarily."""
    recent = residuals[-_STALL_SWEEPS - 1 :]
    return len(recent) > _STALL_SWEEPS and min(recent) > _STALL_SHARE * max(recent)
