"""Executor side of a live fetch: call the download function and convert its results to Arrow."""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from datetime import date
from functools import partial

import pandas as pd
import pyarrow as pa

from barlake.sources.connection import Connection
from barlake.sources.pacing import (
    RetryPolicy,
    RequestThrottler,
    TokenBucket,
    format_error,
)

# Takes a symbol or list of symbols, a start date and an end date. Returns a DataFrame with one
# column per label, or per (symbol, label) pair, and dates in the index or a `Date` column.
DownloadFn = Callable[[str | list[str], date, date], pd.DataFrame]
FetchFn = Callable[[str | list[str]], pd.DataFrame]


@dataclass(frozen=True)
class DownloadClient:
    """Downloads data from `start` to `end` and yields responses with the Arrow schema `layout`.

    Each task makes one call at a time, limited to `rate` calls per second if set.
    """

    download: DownloadFn
    start: date
    end: date
    layout: pa.Schema
    group_size: int | None
    seconds: float
    rate: float | None
    burst: int
    backoff: RetryPolicy

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one response per symbol, recording any failure as that symbol's error."""
        group_size = self.group_size or 1
        with self._connected() as fetch:
            for batch in batches:
                symbols = batch.column("ticker").to_pylist()
                for offset in range(0, len(symbols), group_size):
                    group = symbols[offset : offset + group_size]
                    responses = (
                        self._answer_together(fetch, group) if len(group) > 1 else {}
                    )
                    for symbol in group:
                        yield responses.get(symbol) or self._answer_alone(fetch, symbol)

    def answer_requests(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send one request per `symbols` list. If it fails, yield the error for every symbol."""
        with self._connected() as fetch:
            for group in (
                group for batch in batches for group in batch["symbols"].to_pylist()
            ):
                try:
                    symbol_pdfs = _split_by_symbol(fetch(group), group)
                except Exception as exc:
                    yield from (self._failure(symbol, exc) for symbol in group)
                else:
                    yield from (
                        self._readable(symbol, pdf)
                        for symbol, pdf in symbol_pdfs.items()
                    )

    @contextmanager
    def _connected(self) -> Iterator[FetchFn]:
        throttler = RequestThrottler(
            TokenBucket(self.rate, self.burst) if self.rate else None, self.backoff
        )
        with closing(Connection(self.download, self.seconds)) as conn:
            yield lambda symbols: throttler.request(
                partial(conn.call, symbols, self.start, self.end)
            )

    def _readable(self, symbol: str, pdf: pd.DataFrame) -> pa.RecordBatch:
        """Convert `pdf` to a response. If parsing fails, dates are null so no job loads it."""
        try:
            return self._row(symbol, _to_response(pdf))
        except Exception:
            return self._row(symbol, {})

    def _answer_together(
        self, fetch: FetchFn, group: list[str]
    ) -> dict[str, pa.RecordBatch]:
        """Fetch a group in one request. Errors surface later, in the per-symbol fallback."""
        responses = {}
        with suppress(Exception):
            pdf = fetch(group)
            for symbol in group if pdf.columns.nlevels > 1 else ():
                with suppress(Exception):
                    responses[symbol] = self._row(
                        symbol, _to_response(_select_symbol_columns(pdf, symbol))
                    )
        return responses

    def _answer_alone(self, fetch: FetchFn, symbol: str) -> pa.RecordBatch:
        try:
            pdf = fetch([symbol] if self.group_size else symbol)
            return self._row(symbol, _to_response(_select_symbol_columns(pdf, symbol)))
        except Exception as exc:
            return self._failure(symbol, exc)

    def _failure(self, symbol: str, exc: Exception) -> pa.RecordBatch:
        return self._row(symbol, {"error": format_error(exc)})

    def _row(self, symbol: str, response: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"ticker": symbol, **response}], self.layout)


def _split_by_symbol(pdf: pd.DataFrame, group: list[str]) -> dict[str, pd.DataFrame]:
    """Split a multi-symbol download into one DataFrame per requested symbol it contains."""
    columns = pdf.columns
    if columns.empty:
        return {}
    if columns.nlevels == 1:
        if len(group) > 1:
            raise ValueError("the answer does not say which symbol it is for")
        return {group[0]: pdf}
    level_values = {*columns.unique(0), *columns.unique(1)}
    return {
        symbol: _select_symbol_columns(pdf, symbol)
        for symbol in group
        if symbol in level_values
    }


def _select_symbol_columns(pdf: pd.DataFrame, symbol: str) -> pd.DataFrame:
    """Select a symbol's columns. Clients may put the symbol in either MultiIndex level."""
    if pdf.columns.nlevels == 1:
        return pdf
    return pdf.xs(
        symbol, axis="columns", level=0 if symbol in pdf.columns.unique(0) else 1
    )


def _to_response(pdf: pd.DataFrame) -> dict:
    if "Date" in pdf.columns:
        pdf = pdf.set_index("Date")
    if len(pdf) and pd.api.types.is_numeric_dtype(pdf.index):
        raise ValueError("the frame has no days")
    # Drop the time zone instead of converting it, so each bar keeps its exchange-local date.
    timestamps = pd.DatetimeIndex(pdf.index).tz_localize(None)
    return {
        "dates": [None if pd.isna(ts) else ts.to_pydatetime() for ts in timestamps],
        "quotes": [
            {"label": str(label), "series": _to_floats(values)}
            for label, values in pdf.items()
        ],
    }


def _to_floats(values: pd.Series) -> list[float]:
    return pd.to_numeric(values, errors="coerce").astype("float64").tolist()
