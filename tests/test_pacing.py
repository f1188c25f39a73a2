"""Tests for live fetch rate limits, retries and timeouts, using fake providers and errors."""

import os
import time
from collections import Counter
from datetime import date
from email.utils import formatdate
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.operators.filters import watchlist_to_df
from barlake.sources.pacing import (
    RetryPolicy,
    RequestError,
    RequestThrottler,
    TokenBucket,
    retry_after,
)
from barlake.sources.provider import LiveProvider, fetch_bars
from barlake.sources.replies import UNADJUSTED_LABELS
from tests.compare import assert_rows

DAY = date(2024, 5, 2)
FRAME = pd.DataFrame(dict.fromkeys(UNADJUSTED_LABELS, 1.0), pd.to_datetime([DAY]))


class FakeClock:
    """A clock that advances only when sleep() is called."""

    def __init__(self):
        self.sleeps = []

    def monotonic(self):
        return sum(self.sleeps)

    def sleep(self, seconds):
        self.sleeps.append(seconds)


def make_http_error(status, **headers):
    error = OSError("failed")
    error.response = SimpleNamespace(status_code=status, headers=headers)
    return error


@settings(deadline=None)
@given(st.lists(st.floats(0, 3), max_size=30), st.floats(0.1, 20), st.integers(1, 4))
def test_token_bucket_enforces_rate_limit_in_every_window(delays, rate, burst):
    clock, call_times = FakeClock(), []
    bucket = TokenBucket(rate, burst, clock)
    for delay in delays:
        clock.sleep(delay)
        bucket.take()
        call_times.append(clock.monotonic())
    for start_index, start in enumerate(call_times):
        for count, end in enumerate(call_times[start_index:], 1):
            assert count <= burst + (end - start) * rate + 1e-6
    assert clock.monotonic() <= sum(delays) + max(len(delays) - burst, 0) / rate + 1e-6


@pytest.mark.parametrize(
    ("failure", "wait"),
    [
        (
            HTTPError(
                "https://quotes.example", 429, "busy", {"Retry-After": "7"}, None
            ),
            7,
        ),
        (make_http_error(503), 0),
        (make_http_error(429, **{"Retry-After": "soon"}), 0),
        (make_http_error(429, **{"Retry-After": formatdate(0, usegmt=True)}), 0),
        (make_http_error(404), None),
        (ConnectionResetError(), 0),
        (RuntimeError("429"), 0),
        (RuntimeError("Too Many Requests. Try after a while."), 0),
        (KeyError("no prices for 429"), None),
        (TimeoutError("no answer"), None),
    ],
)
def test_only_transient_errors_are_retryable(failure, wait):
    assert retry_after(failure) == wait


def test_exponential_backoff_is_capped_and_outage_suspends_retries():
    clock, calls = FakeClock(), []
    throttler = RequestThrottler(
        None, RetryPolicy(retries=4, first_delay=2, longest_delay=10, outage=2), clock
    )

    def count_attempts(retry_after_seconds=0.0):
        def raise_busy_error():
            calls.append(None)
            raise RequestError("busy", retry_after_seconds)

        calls.clear()
        with pytest.raises(RequestError):
            throttler.request(raise_busy_error)
        return len(calls)

    assert count_attempts() == 5
    assert all(
        cap / 2 <= delay <= cap for delay, cap in zip(clock.sleeps, (2, 4, 8, 10))
    )
    assert (
        count_attempts(retry_after_seconds=3600) == 5 and clock.sleeps[4:] == [10] * 4
    )
    assert count_attempts() == 1
    assert throttler.request(lambda: "back again") == "back again"
    assert count_attempts() == 5


def test_fetch_succeeds_within_rate_limit_after_two_429_responses(spark, folder):
    call_log = Path(folder("calls"))
    rate = 20
    connections = 2
    frame = FRAME
    symbols = [f"S{n}" for n in range(8)]

    def download(symbol, start, end):
        with call_log.open("a") as log:
            log.write(f"{symbol} {time.monotonic()}\n")
        if symbol == "UNKNOWN" or call_log.read_text().count(f"{symbol} ") <= 2:
            status = 404 if symbol == "UNKNOWN" else 429
            raise HTTPError("https://quotes.example", status, "refused", {}, None)
        return frame

    backoff = RetryPolicy(first_delay=0.001)
    provider = LiveProvider(
        download, connections, calls_per_second=rate, backoff=backoff
    )
    fetched = fetch_bars(
        watchlist_to_df(spark, [*symbols, "UNKNOWN"]), provider, DAY, DAY
    )
    error_row = "UNKNOWN", "provider_error: HTTPError: HTTP Error 404: refused"
    assert_rows(
        fetched.select("ticker", "error"),
        [error_row, *((name, None) for name in symbols)],
    )

    requested_symbols, call_times = zip(
        *map(str.split, call_log.read_text().splitlines())
    )
    assert Counter(requested_symbols) == {**dict.fromkeys(symbols, 3), "UNKNOWN": 1}
    call_times = sorted(map(float, call_times))
    # Process startup can delay the logged timestamp of each connection's first call.
    assert len(call_times) <= 2 * connections + rate * (call_times[-1] - call_times[0])


def test_hung_or_crashed_call_terminates_before_next_call_starts(spark, folder):
    call_log, frame = Path(folder("calls")), FRAME

    def download(symbol, start, end):
        for _ in range(2000 if symbol.startswith("HANGING") else 5):
            with call_log.open("a") as log:
                log.write(f"{symbol}\n")
            time.sleep(0.02)
        if symbol == "CRASHING":
            os._exit(1)
        return frame

    symbols = ["HANGING", "A", "CRASHING", "B", "HANGING TOO", "C"]
    provider = LiveProvider(download, connections=1, seconds=3)
    fetched = fetch_bars(watchlist_to_df(spark, symbols), provider, DAY, DAY)
    assert_rows(fetched.where("error IS NULL").select("ticker"), ["A", "B", "C"])
    heartbeats = call_log.read_text().splitlines()
    assert sum(prev != curr for prev, curr in pairwise(heartbeats)) == len(symbols) - 1
    time.sleep(0.2)
    assert call_log.read_text().splitlines() == heartbeats
