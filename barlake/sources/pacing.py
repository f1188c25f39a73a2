"""Rate-limit a task's provider requests and retry transient failures."""

import random
import re
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from typing import TypeVar

Answer = TypeVar("Answer")

# Retryable HTTP status codes, and the messages clients use for the most common ones.
RETRYABLE_STATUSES = (408, 425, 429, 500, 502, 503, 504)
_RETRYABLE_MESSAGE_PATTERN = re.compile(
    r"too many requests|rate.?limit|service unavailable|(^|http|error|status)\W*(429|50[234])\b",
    re.IGNORECASE | re.MULTILINE,
)
_DISCONNECT_ERRORS = (BrokenPipeError, ConnectionAbortedError, ConnectionResetError)


class RequestError(Exception):
    """A failed request. `retry_after` is the minimum retry delay, or None if not retryable."""

    def __init__(self, text: str, retry_after: float | None = None):
        super().__init__(text)
        self.retry_after = retry_after


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: retry up to `retries` times, doubling the delay from `first_delay`.

    Delays are capped at `longest_delay` seconds. After `outage` consecutive requests exhaust their
    retries, retrying is disabled until a request succeeds. During a provider outage, a long
    watchlist therefore fails in minutes rather than days.
    """

    retries: int = 4
    first_delay: float = 1.0
    longest_delay: float = 60.0
    outage: int = 3

    def delay(self, failure_count: int, asked_for: float) -> float:
        """Return the backoff delay, with jitter so tasks don't all retry at once."""
        base_delay = min(
            self.first_delay * 2.0 ** min(failure_count - 1, 64), self.longest_delay
        )
        return min(
            max(random.uniform(base_delay / 2, base_delay), asked_for),
            self.longest_delay,
        )


class TokenBucket:
    """Allows `rate` calls per second, with bursts of up to `burst` calls after an idle period."""

    def __init__(self, rate: float, burst: int = 1, clock=time):
        self._rate = rate
        self._burst = burst
        self._clock = clock
        self._tokens = float(burst)
        self._counted_at = clock.monotonic()

    def take(self) -> None:
        """Acquire a token, blocking until one is available."""
        now = self._clock.monotonic()
        self._tokens = (
            min(self._tokens + (now - self._counted_at) * self._rate, self._burst) - 1
        )
        self._counted_at = now
        if self._tokens < 0:
            self._clock.sleep(-self._tokens / self._rate)


class RequestThrottler:
    """Throttles and retries one task's requests. Every attempt, including retries, uses a token."""

    def __init__(self, bucket: TokenBucket | None, backoff: RetryPolicy, clock=time):
        self._bucket = bucket
        self._backoff = backoff
        self._clock = clock
        self._given_up = 0

    def request(self, request_fn: Callable[[], Answer]) -> Answer:
        """Call `request_fn` with retries. Return its result or raise the last `RequestError`."""
        max_retries = (
            self._backoff.retries if self._given_up < self._backoff.outage else 0
        )
        failure_count = 0
        while True:
            if self._bucket:
                self._bucket.take()
            try:
                result = request_fn()
            except RequestError as exc:
                if exc.retry_after is None:
                    raise
                failure_count += 1
                if failure_count > max_retries:
                    self._given_up += 1
                    raise
                self._clock.sleep(self._backoff.delay(failure_count, exc.retry_after))
            else:
                self._given_up = 0
                return result


def format_error(exc: BaseException) -> str:
    """Format an exception for storage, escaping characters that UTF-8 cannot encode."""
    prefix = "" if isinstance(exc, RequestError) else f"{type(exc).__name__}: "
    return f"{prefix}{exc}".encode(errors="backslashreplace").decode()


def retry_after(exc: BaseException) -> float | None:
    """Return the minimum retry delay in seconds, or None if the error is not retryable.

    An HTTP status on the exception or its `response` takes precedence. Without one, dropped
    connections and errors whose message indicates a rate limit or unavailability are retryable.
    """
    sources = exc, getattr(exc, "response", None)
    codes = (
        getattr(s, attr, None)
        for s in sources
        for attr in ("status_code", "status", "code")
    )
    if status := next((code for code in codes if isinstance(code, int)), None):
        retryable = status in RETRYABLE_STATUSES
    else:
        message = f"{type(exc).__name__}\n{exc}"
        retryable = isinstance(
            exc, _DISCONNECT_ERRORS
        ) or _RETRYABLE_MESSAGE_PATTERN.search(message)
    return max(map(_parse_retry_after, sources)) if retryable else None


def _parse_retry_after(holder: object) -> float:
    """Parse the Retry-After header (seconds or an HTTP date) into a delay, defaulting to 0."""
    with suppress(AttributeError, KeyError, TypeError, ValueError):
        value = str(holder.headers["Retry-After"])
        if value[:1].isdigit():
            return float(value)
        return max(parsedate_to_datetime(value).timestamp() - time.time(), 0.0)
    return 0.0
