"""Fetch daily bars for many symbols from a market data provider."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, nullif, when
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.operators.conform import union_all
from barlake.operators.filters import filter_daily_by_watchlist
from barlake.schemas import RESPONSES, BAR_COLUMNS
from barlake.session import get_task_slots
from barlake.sources import connection, downloads, pacing
from barlake.sources.downloads import DownloadFn
from barlake.sources.pacing import RetryPolicy
from barlake.sources.replies import (
    BAR_LABELS,
    get_latest_reply_ids,
    get_latest_replies,
    validate_replies,
    explode_replies,
)
from barlake.storage.scratch import new_scratch_path, materialize

# Pickle these modules by value so executors don't need this package installed.
register_pickle_by_value(connection)
register_pickle_by_value(downloads)
register_pickle_by_value(pacing)


class Provider(Protocol):
    def answer(self, symbols: DataFrame, start: date, end: date) -> DataFrame:
        """Return exactly one row for each of the distinct `symbols`, in the `RESPONSES` schema."""


class GroupProvider(Protocol):
    def answer_requests(self, requests: DataFrame, start: date, end: date) -> DataFrame:
        """Send one request for each row's `symbols` list and materialize the `RESPONSES` rows.

        A failed request returns an error for every symbol. A successful one omits unknown symbols.
        """


@dataclass(frozen=True)
class LiveProvider:
    """Calls a download function on the executors, once per symbol or per group of symbols.

    If `group_size` is set, the function receives lists of at most that many symbols. Symbols that
    a multi-symbol request fails to return are then requested individually.

    At most `connections` calls run concurrently (default: one per core). A call that exceeds the
    `seconds` timeout is killed before the next starts. `calls_per_second` is a cluster-wide rate
    limit split evenly across connections, each of which may make `burst` calls after being idle.
    Transient failures, such as HTTP 429, are retried per connection according to `backoff`.

    Any remaining exception is recorded as the symbol's error. Responses are materialized eagerly,
    so downstream steps never refetch. Spark task retries do, so the function must be idempotent.
    It runs in a forked child of the task process, and its result must be picklable.
    """

    download: DownloadFn
    connections: int | None = None
    group_size: int | None = None
    seconds: float = 300
    calls_per_second: float | None = None
    burst: int = 1
    backoff: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        limits = self.connections, self.seconds, self.calls_per_second, self.burst
        if any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError(
                "connections, seconds, the rate and its burst must be above zero"
            )

    def answer(self, symbols: DataFrame, start: date, end: date) -> DataFrame:
        return self._ask(symbols, start, end, downloads.DownloadClient.answer_all)

    def answer_requests(self, requests: DataFrame, start: date, end: date) -> DataFrame:
        return self._ask(requests, start, end, downloads.DownloadClient.answer_requests)

    def _ask(
        self, df: DataFrame, start: date, end: date, fetch_partition: Callable
    ) -> DataFrame:
        spark = df.sparkSession
        num_tasks = self.connections or get_task_slots(spark)
        client = downloads.DownloadClient(
            self.download,
            start,
            end,
            to_arrow_schema(RESPONSES),
            self.group_size,
            self.seconds,
            rate=self.calls_per_second and self.calls_per_second / num_tasks,
            burst=self.burst,
            backoff=self.backoff,
        )
        partitioned_df = df.repartition(num_tasks, *df.columns)
        responses = partitioned_df.mapInArrow(
            partial(fetch_partition, client), RESPONSES
        )
        return materialize(responses, new_scratch_path(spark, "answers"))


@dataclass(frozen=True)
class RecordedProvider:
    """Replays each symbol's latest recorded reply, regardless of the requested date range."""

    replies: DataFrame

    def answer(self, symbols: DataFrame, start: date, end: date) -> DataFrame:
        latest_ids = filter_daily_by_watchlist(
            get_latest_reply_ids(self.replies, "ticker"), symbols
        )
        matched_df = get_latest_replies(self.replies, latest_ids).select(
            *RESPONSES.names
        )
        unmatched_df = symbols.join(latest_ids, "ticker", "left_anti")
        return union_all(
            [matched_df, unmatched_df.withColumn("error", lit("no reply"))]
        )

    def answer_requests(self, requests: DataFrame, start: date, end: date) -> DataFrame:
        """Replay each request, failing it entirely if any symbol's reply is an error."""
        symbols = requests.select(explode("symbols").alias("ticker"), "symbols")
        latest_ids = symbols.join(
            get_latest_reply_ids(self.replies, "ticker"), "ticker", "left"
        )
        recorded_df = get_latest_replies(self.replies, latest_ids).select(
            *RESPONSES.names
        )
        error = F.max("error").over(Window.partitionBy("symbols"))
        joined_df = latest_ids.join(recorded_df, "ticker", "left").withColumn(
            "error", error
        )
        succeeded = col("error").isNull()
        responses = joined_df.where(
            ~succeeded | col("reply_id").isNotNull()
        ).withColumns(
            {name: when(succeeded, col(name)) for name in ("dates", "quotes")}
        )
        path = new_scratch_path(requests.sparkSession, "answers")
        return materialize(responses.select(*RESPONSES.names), path)


def fetch_responses(
    watchlist: DataFrame, provider: Provider | DownloadFn, start: date, end: date
) -> DataFrame:
    """Fetch one response for each distinct non-null ticker in the watchlist."""
    provider = LiveProvider(provider) if callable(provider) else provider
    symbols = watchlist.select("ticker").where(col("ticker").isNotNull()).distinct()
    return provider.answer(symbols, start, end)


def fetch_bars(
    watchlist: DataFrame, provider: Provider | DownloadFn, start: date, end: date
) -> DataFrame:
    """Fetch unadjusted bars from `start` to `end` (inclusive) for every watchlist symbol.

    A failed symbol yields one row with only its ticker and an `error`; others are unaffected.
    """
    validated_df = validate_replies(
        fetch_responses(watchlist, provider, start, end), BAR_LABELS
    )
    failed = col("reason").isNotNull()
    error_detail = coalesce("field", nullif(col("error"), lit("")))
    responses = validated_df.select(
        "ticker",
        when(failed, concat_ws(": ", "reason", error_detail)).alias("failure"),
        when(~failed, col("dates")).alias("dates"),
        "quotes",
    )
    bars = explode_replies(responses, BAR_LABELS, keep_empty=True)
    failed_or_in_range = col("failure").isNotNull() | col("date").between(start, end)
    return bars.where(failed_or_in_range).select(
        *BAR_COLUMNS, col("failure").alias("error")
    )
