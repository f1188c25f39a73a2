"""Executor-side solver for minimum-variance weights over a bounded candidate set."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GRADIENT_TOLERANCE = 1e-13


def weigh_candidates(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve for each list's minimum-variance `holdings` among its `candidates`.

    `mix` holds the resulting portfolio's mean-centered daily returns.
    """
    for batch in batches:
        rows = []
        for list_id, common_days, candidates in zip(
            *batch.select(["list_id", "common", "candidates"])
        ):
            members, days = candidates.values, common_days.values.to_numpy()
            series = zip(members.field("days"), members.field("returns"))
            centered_returns = np.column_stack(
                [_center_returns(days, *member_series) for member_series in series]
            )
            weights = min_variance_weights(centered_returns)
            nonzero_idx = np.flatnonzero(weights)
            tickers = members.field("ticker").take(nonzero_idx).to_pylist()
            portfolio_returns = centered_returns[:, nonzero_idx] @ weights[nonzero_idx]
            holdings = [
                {"ticker": t, "weight": w}
                for t, w in zip(tickers, weights[nonzero_idx])
            ]
            rows.append(
                {
                    "list_id": list_id.as_py(),
                    "holdings": holdings,
                    "mix": portfolio_returns,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, layout)


def against_mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each member's `beta` against its list's portfolio returns (`mix`).

    A beta below 1 means that shifting some weight to the member would reduce portfolio variance.
    """
    for batch in batches:
        betas = []
        for common_days, portfolio_returns, *member_series in zip(
            *batch.select(["common", "mix", "days", "returns"])
        ):
            portfolio_returns = portfolio_returns.values.to_numpy()
            betas.append(
                _center_returns(common_days.values.to_numpy(), *member_series)
                @ portfolio_returns
                / (portfolio_returns @ portfolio_returns)
            )
        yield batch.select(["list_id", "ticker"]).append_column(
            "beta", pa.array(betas, "double")
        )


def min_variance_weights(centered_returns: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimize the norm of the weighted column sum.

    Adding a row of ones reduces this to non-negative least squares, up to normalization. No
    covariance matrix is inverted, so identical series and more members than days are supported.
    Columns that overflow get zero weight, unless all of them do.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        norms = np.nan_to_num(
            np.linalg.norm(centered_returns, axis=0), nan=np.inf, posinf=np.inf
        )
    weights = np.zeros(len(norms))
    is_finite = np.isfinite(norms)
    min_norm = norms.min()
    if min_norm in (0, np.inf):
        weights[norms == min_norm] = 1
    else:
        augmented = np.vstack(
            [np.ones(is_finite.sum()), centered_returns[:, is_finite] / min_norm]
        )
        scales = np.linalg.norm(augmented, axis=0)
        q, r = np.linalg.qr(augmented / scales)
        weights[is_finite] = _solve_nnls(r, q[0]) / scales
    return weights / weights.sum()


def _solve_nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a non-negative least squares problem.

    Uses the active-set method of Lawson and Hanson, "Solving Least Squares Problems" (1974).
    """
    solution = np.zeros(matrix.shape[1])
    for _ in range(10 * len(solution)):
        is_free = solution > 0
        neg_gradient = np.where(is_free, 0, matrix.T @ (target - matrix @ solution))
        if neg_gradient.max() <= _GRADIENT_TOLERANCE:
            break
        is_free[neg_gradient.argmax()] = True
        while True:
            trial = np.zeros(len(solution))
            trial[is_free] = np.linalg.lstsq(matrix[:, is_free], target, rcond=None)[0]
            infeasible_idx = np.flatnonzero(trial < 0)
            if not len(infeasible_idx):
                break
            # Step toward the trial until a variable reaches zero, then move it to the active set.
            step_sizes = solution[infeasible_idx] / (
                solution[infeasible_idx] - trial[infeasible_idx]
            )
            solution = np.maximum(solution + step_sizes.min() * (trial - solution), 0)
            is_free[infeasible_idx[step_sizes.argmin()]] = False
        solution = trial
    return solution


def _center_returns(
    common_days: np.ndarray, days: pa.Scalar, returns: pa.Scalar
) -> np.ndarray:
    aligned = returns.values.to_numpy()[
        np.searchsorted(days.values.to_numpy(), common_days)
    ]
    with np.errstate(over="ignore", invalid="ignore"):
        return aligned - aligned.mean()
