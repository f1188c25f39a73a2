"""Executor-side functions that compute pairwise correlations for one tile or batch at a time.

A tile holds the return series for one or two blocks of a list's members. Its correlations are
computed by matrix multiplication, which avoids materializing a row per pair and date. A batch holds
selected pairs from many short lists, along with the return series they need.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Below this ratio of centered to raw sum of squares, cancellation causes a loss of precision.
_CANCELLATION_THRESHOLD = 1e-4

_RETURNS_PER_STEP = 1 << 16


class Pairs(NamedTuple):
    """Row indices, common day counts and correlations (NaN if undefined) of a tile's pairs."""

    first: np.ndarray
    second: np.ndarray
    days: np.ndarray
    correlation: np.ndarray


def pair_correlations(tile: pa.Table, min_days: int) -> pa.Table:
    """Return one row per pair with at least `min_days` common days, with `ticker_a < ticker_b`."""
    tile = tile.sort_by("ticker")
    pairs = _correlate(tile, min_days)
    tickers = tile["ticker"]
    return pa.table(
        {
            "ticker_a": tickers.take(pairs.first),
            "ticker_b": tickers.take(pairs.second),
            "days": pa.array(pairs.days, pa.int64()),
            "correlation": pa.array(
                pairs.correlation, mask=np.isnan(pairs.correlation)
            ),
        }
    )


def batch_correlations(pairs: pa.Table, series: pa.Table, min_days: int) -> pa.Table:
    """Compute the `correlation` of each pair in a batch with at least `min_days` common `days`."""
    tickers = series["ticker"].combine_chunks()
    indices = [
        pc.index_in(pairs[col_name], tickers) for col_name in ("ticker_a", "ticker_b")
    ]
    has_both_series = pc.and_(*map(pc.is_valid, indices))
    idx_a, idx_b = (idx.filter(has_both_series).to_numpy() for idx in indices)

    returns, valid_mask = _as_matrix(series)
    day_counts, correlation = np.zeros((2, len(idx_a)))
    chunk_size = max(1, _RETURNS_PER_STEP // max(1, returns.shape[1]))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(idx_a), chunk_size)
    ):
        common_mask = valid_mask[idx_a[chunk]] * valid_mask[idx_b[chunk]]
        day_counts[chunk] = common_mask.sum(axis=1)
        correlation[chunk] = _rowwise_correlation(
            returns[idx_a[chunk]], returns[idx_b[chunk]], common_mask
        )
    result = (
        pairs.filter(has_both_series)
        .select(["ticker_a", "ticker_b", "lists"])
        .append_column("days", pa.array(day_counts.astype(np.int64)))
        .append_column("correlation", pa.array(correlation, mask=np.isnan(correlation)))
    )
    return result.filter(day_counts >= min_days)


def spanning_edges(tile: pa.Table, min_days: int, min_correlation: float) -> pa.Table:
    """Find the connected components of a tile's highly correlated pairs.

    Returns at most one edge per ticker, linking it to the root of its component.
    """
    tile = tile.sort_by("ticker")
    pairs = _correlate(tile, min_days)
    tickers = tile["ticker"]
    is_edge = pairs.correlation >= min_correlation
    idx_a = pairs.first[is_edge]
    idx_b = pairs.second[is_edge]
    roots = np.arange(len(tile))
    while np.any(roots[idx_a] != roots[idx_b]):
        min_roots = np.minimum(roots[idx_a], roots[idx_b])
        np.minimum.at(roots, idx_a, min_roots)
        np.minimum.at(roots, idx_b, min_roots)
        roots = roots[roots]
    (non_root_idx,) = np.nonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "ticker": tickers.take(non_root_idx),
            "root": tickers.take(roots[non_root_idx]),
        }
    )


def _correlate(tile: pa.Table, min_days: int) -> Pairs:
    returns, valid_mask = _as_matrix(tile)
    day_counts = valid_mask @ valid_mask.T
    sums = returns @ valid_mask.T
    sum_sq = np.square(returns) @ valid_mask.T
    sum_xy = returns @ returns.T

    # A two-block tile computes only cross-block pairs; each block has its own tile for the rest.
    block_ids = tile["block"].to_numpy()
    pair_mask = (block_ids[:, None] != block_ids) | (
        tile["low_block"][0] == tile["high_block"][0]
    )
    idx_a, idx_b = np.nonzero(np.triu(pair_mask & (day_counts >= min_days), 1))

    count = day_counts[idx_a, idx_b]
    sum_x = sums[idx_a, idx_b]
    sum_y = sums[idx_b, idx_a]
    sum_xx = sum_sq[idx_a, idx_b]
    sum_yy = sum_sq[idx_b, idx_a]
    centered_xx = sum_xx - sum_x**2 / count
    centered_yy = sum_yy - sum_y**2 / count
    centered_xy = sum_xy[idx_a, idx_b] - sum_x * sum_y / count
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = centered_xy / np.sqrt(centered_xx * centered_yy)
    correlation[(sum_xx == 0) | (sum_yy == 0)] = np.nan
    is_unstable = (centered_xx < _CANCELLATION_THRESHOLD * sum_xx) | (
        centered_yy < _CANCELLATION_THRESHOLD * sum_yy
    )
    for pair_idx in np.flatnonzero(is_unstable):
        x, y = idx_a[[pair_idx]], idx_b[[pair_idx]]
        (correlation[pair_idx],) = _rowwise_correlation(
            returns[x], returns[y], valid_mask[x] * valid_mask[y]
        )
    return Pairs(idx_a, idx_b, count.astype(np.int64), np.clip(correlation, -1, 1))


def _as_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled ticker-by-day return matrix and a mask that is 1 where a return exists."""
    day_lists, return_lists = (
        tile[name].combine_chunks() for name in ("days", "returns")
    )
    row_idx = np.repeat(np.arange(len(tile)), day_lists.value_lengths().to_numpy())
    days, col_idx = np.unique(day_lists.flatten().to_numpy(), return_inverse=True)
    returns, valid_mask = np.zeros((2, len(tile), len(days)))
    returns[row_idx, col_idx] = return_lists.flatten().to_numpy()
    valid_mask[row_idx, col_idx] = 1
    return returns, valid_mask


def _rowwise_correlation(
    x: np.ndarray, y: np.ndarray, common_mask: np.ndarray
) -> np.ndarray:
    """Correlate corresponding rows over their common days, returning NaN if either is constant."""
    day_counts = np.maximum(common_mask.sum(axis=1, keepdims=True), 1)
    first_day_idx = common_mask.argmax(axis=1)

    def center_rows(rows: np.ndarray) -> np.ndarray:
        # Shift each row by one of its own values first, so a constant row becomes exactly zero.
        shifted = (rows - rows[np.arange(len(rows)), first_day_idx, None]) * common_mask
        return (shifted - shifted.sum(axis=1, keepdims=True) / day_counts) * common_mask

    x, y = center_rows(x), center_rows(y)
    centered_xy, centered_xx, centered_yy = (
        np.einsum("ij,ij->i", *operands) for operands in ((x, y), (x, x), (y, y))
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.clip(centered_xy / np.sqrt(centered_xx * centered_yy), -1, 1)
