"""Executor-side factor model logic: matrix products over blocks of per-ticker time series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Tasks emit partial sums in row strips of this many days, so the reduction can run in parallel.
STRIP_DAYS = 64

_CELLS_PER_BATCH = 1 << 22


def covariance_times(
    days: np.ndarray, basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this task's partial product of the day-by-day covariance and `basis`, by `strip`."""
    product = np.zeros_like(basis)
    for _, deviations in _iter_dense_blocks(days, batches):
        product += deviations.T @ (deviations @ basis)
    strips = np.split(product, range(STRIP_DAYS, len(days), STRIP_DAYS))
    yield pa.record_batch(
        {"strip": range(len(strips)), "sums": list(map(np.ravel, strips))}
    )


def add_strips(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial products from all tasks for one strip."""
    total = 0.0
    for batch in parts:
        strip = batch["strip"][:1]
        total += batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
    yield pa.record_batch({"strip": strip, "sums": [total]})


def project(
    days: np.ndarray, directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Project each ticker's series onto `directions`, yielding `ticker` and `loadings`."""
    for tickers, deviations in _iter_dense_blocks(days, batches):
        yield pa.record_batch(
            {"ticker": tickers, "loadings": list(deviations @ directions)}
        )


def _iter_dense_blocks(
    days: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield blocks of tickers with a dense ticker-by-day deviation matrix, zero-filling gaps."""
    block_size = max(_CELLS_PER_BATCH // len(days), 1)
    for batch in batches:
        for block in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            rows = np.repeat(np.arange(len(block)), block["days"].value_lengths())
            matrix = np.zeros((len(block), len(days)))
            columns = np.searchsorted(days, block["days"].flatten())
            matrix[rows, columns] = block["deviations"].flatten()
            yield block["ticker"], matrix
