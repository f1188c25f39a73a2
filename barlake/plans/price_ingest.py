"""Daily price job: ingest the trailing month for watchlist symbols into the lake.

There is one variant per source type, and all write through `load_bars`. Writes are append-only, so
overlapping runs create duplicate bars. `storage.lake.upsert_loads` maintains a deduplicated table.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barlake.operators.adjust import adjust_prices
from barlake.operators.conform import (
    conform_bars,
    date_to_string,
    lowercase_columns,
    select_columns,
    tag_symbol,
)
from barlake.operators.filters import (
    Watchlist,
    trailing_period,
    filter_daily_by_watchlist,
    filter_by_watchlist,
    watchlist_to_df,
)
from barlake.operators.reshape import isolate_bad_columns, wide_to_long
from barlake.operators.trades import daily_bars
from barlake.plans.reporting import (
    LoadReport,
    format_rows,
    log_rejects,
    reporting_failure,
)
from barlake.schemas import BAR_COLUMNS
from barlake.sources.downloads import DownloadFn
from barlake.sources.literal import rows_to_dataframe
from barlake.sources.provider import Provider, fetch_responses
from barlake.sources.replies import (
    UNADJUSTED_LABELS,
    BAR_LABELS,
    get_valid_replies,
    get_latest_reply_ids,
    get_latest_replies,
    validate_replies,
    explode_replies,
)
from barlake.storage.partitioned import append_nonempty_rows
from barlake.storage.scratch import cached

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# A request for this many days covers the longest calendar month.
MAX_MONTH_DURATION = timedelta(days=31)

# Lowercase column names that a download may use for the adjusted close.
_ADJ_CLOSE_ALIASES = ("adj close", "adj_close")


def ingest_bars(
    watchlist: Watchlist,
    as_of: date,
    bars: DataFrame,
    target: str,
    profile: DataFrame | None = None,
) -> LoadReport:
    """Load the month ending at `as_of` from a table of daily bars. Duplicates are preserved.

    Prices are scaled by the adjusted close, or treated as already adjusted if that column is
    missing. An optional `profile` of the source's tickers is passed to `filter_by_watchlist`.
    """
    recent_bars = trailing_period(_adjust_bars(lowercase_columns(bars)), as_of)
    with reporting_failure("read the watchlist"):
        watchlist_bars = filter_by_watchlist(recent_bars, watchlist, profile)
    return load_bars(conform_bars(watchlist_bars), target)


def ingest_replies(watchlist: Watchlist, replies: DataFrame, target: str) -> LoadReport:
    """Load the recorded provider reply to the latest request for each symbol and run."""
    with reporting_failure("read the replies"):
        reply_ids = filter_daily_by_watchlist(
            get_latest_reply_ids(replies, "ticker", "as_of"), watchlist
        )
    return ingest_responses(get_latest_replies(replies, reply_ids), target)


def ingest_from_provider(
    spark: SparkSession,
    watchlist: Watchlist,
    provider: Provider | DownloadFn,
    as_of: date,
    target: str,
    *,
    adjusted: bool = False,
) -> LoadReport:
    """Fetch the month ending at `as_of` from a provider and load the responses.

    Prices are adjusted using the provider's `Adj Close`. If `adjusted` is true, that field is not
    required and prices are stored as is.
    """
    symbols = watchlist_to_df(spark, watchlist)
    with reporting_failure("fetch from the provider"):
        responses = fetch_responses(
            symbols, provider, as_of - MAX_MONTH_DURATION, as_of
        )
    return ingest_responses(responses.withColumn("as_of", lit(as_of)), target, adjusted)


def ingest_wide(
    watchlist: Sequence[str], wide_df: DataFrame, target: str
) -> LoadReport:
    """Load a multi-symbol download with one column per symbol and already adjusted prices."""
    valid_symbols, rejections = isolate_bad_columns(wide_df, watchlist)
    for ticker, reason in rejections:
        log.warning("dropped %s: %s", ticker, reason)
    rejects = rows_to_dataframe(
        wide_df.sparkSession, rejections, "ticker string, reason string"
    )
    bars = date_to_string(wide_to_long(wide_df, valid_symbols))
    return load_bars(bars, target, rejects=rejects, few_symbols=True)


def ingest_single_symbol(symbol: str, df: DataFrame, target: str) -> LoadReport:
    """Load a full single-symbol download with no ticker column, adjusting it like other bars."""
    bars = conform_bars(_adjust_bars(tag_symbol(lowercase_columns(df), symbol)))
    return load_bars(bars, target, few_symbols=True)


def ingest_trades(
    watchlist: Watchlist, as_of: date, ticks: DataFrame, target: str
) -> LoadReport:
    """Load daily bars aggregated from watchlist symbols' trades in the month ending at `as_of`."""
    recent_bars = daily_bars(trailing_period(ticks, as_of, column="traded_at"))
    with reporting_failure("read the watchlist"):
        watchlist_bars = filter_daily_by_watchlist(recent_bars, watchlist)
    with cached(date_to_string(watchlist_bars).select(*BAR_COLUMNS)) as bars:
        return load_bars(bars, target)


def ingest_responses(
    responses: DataFrame, target: str, adjusted: bool = False
) -> LoadReport:
    """Load the month ending at each response's `as_of`, rejecting invalid responses."""
    labels = BAR_LABELS if adjusted else UNADJUSTED_LABELS
    projected_df = responses.select("ticker", "as_of", "error", "dates", "quotes")
    with cached(validate_replies(projected_df, labels)) as validated_df:
        rejects = validated_df.filter(col("reason").isNotNull()).drop("dates", "quotes")
        with reporting_failure("read the replies"):
            log_rejects(rejects)
        recent_bars = trailing_period(
            explode_replies(get_valid_replies(validated_df), labels), col("as_of")
        )
        bars = date_to_string(
            recent_bars if adjusted else adjust_prices(recent_bars)
        ).select(*BAR_COLUMNS)
        return load_bars(bars, target, rejects=rejects)


def load_bars(
    bars: DataFrame,
    target: str,
    *,
    rejects: DataFrame | None = None,
    few_symbols: bool = False,
) -> LoadReport:
    """Append conformed bars to the lake and return a report. Empty input writes nothing."""
    with reporting_failure("read the bars"):
        first_rows = bars.take(PREVIEW_ROWS)
    if not first_rows:
        log.warning("nothing to load; %s is untouched", target)
        return LoadReport(0, rejects=rejects)
    with reporting_failure(f"write to {target}"):
        rows_written = append_nonempty_rows(
            bars, target, "ticker", few_partitions=few_symbols
        )
    log.info(
        "loaded %d rows into %s, among them:\n%s",
        rows_written,
        target,
        format_rows(first_rows),
    )
    return LoadReport(rows_written, first_rows, rejects)


def _adjust_bars(bars: DataFrame) -> DataFrame:
    for column in _ADJ_CLOSE_ALIASES:
        if column in bars.columns:
            return adjust_prices(select_columns(bars, [*BAR_COLUMNS, column]), column)
    return select_columns(bars, BAR_COLUMNS)
