"""Daily price job for providers that accept multi-symbol requests, with a status per symbol.

One bad symbol fails the entire request, so the symbols in a failed request are retried
individually. Only failed requests incur extra calls.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from barlake.operators.filters import Watchlist, trailing_period, watchlist_to_df
from barlake.plans.price_ingest import MAX_MONTH_DURATION, ingest_responses
from barlake.plans.reporting import reporting_failure
from barlake.sources.downloads import DownloadFn
from barlake.sources.provider import GroupProvider, LiveProvider
from barlake.sources.replies import get_valid_replies, validate_replies, explode_replies
from barlake.storage.scratch import (
    new_scratch_path,
    materialize,
    materialize_with_count,
)

GROUP_SIZE = 6

# Symbols are numbered within hash buckets. Each bucket has at most one partially filled group.
_GROUPS_PER_BUCKET = 100


def grouped_price_run(
    spark: SparkSession,
    watchlist: Watchlist,
    provider: GroupProvider | DownloadFn,
    target: str,
    as_of: date | None = None,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Append the month ending at `as_of` (default: today) and return one row per watchlist ticker.

    Each row has the ticker's initial `request_group`, a `group_failed` flag, the number of `bars`
    appended, and a `status`: unknown (to the provider), failed, malformed or loaded. A download
    function is always called with a list of symbols.
    """
    as_of = as_of or date.today()
    provider = LiveProvider(provider) if callable(provider) else provider
    date_bounds = as_of - MAX_MONTH_DURATION, as_of
    with reporting_failure("fetch from the provider"):
        assignments = _assign_request_groups(
            watchlist_to_df(spark, watchlist), group_size
        )
        groups = assignments.groupBy("request_group").agg(
            collect_list("ticker").alias("symbols")
        )
        initial_responses = provider.answer_requests(
            groups.select("symbols"), *date_bounds
        )
        failed_tickers = initial_responses.filter(col("error").isNotNull()).select(
            "ticker"
        )
        retries = provider.answer_requests(
            failed_tickers.select(array("ticker").alias("symbols")), *date_bounds
        )
    responses = initial_responses.filter(col("error").isNull()).unionByName(retries)
    ingest_responses(responses.withColumn("as_of", lit(as_of)), target)

    validated_df = validate_replies(responses)
    reason = col("reason")
    status = when(reason.isNull(), "loaded").when(reason == "provider_error", "failed")
    statuses = validated_df.select(
        "ticker", status.otherwise("malformed").alias("status")
    )
    bars = trailing_period(explode_replies(get_valid_replies(validated_df)), as_of)
    outcomes = (
        assignments.join(
            failed_tickers.withColumn("group_failed", lit(True)), "ticker", "left"
        )
        .join(statuses, "ticker", "left")
        .join(bars.groupBy("ticker").agg(F.count("*").alias("bars")), "ticker", "left")
    )
    return outcomes.fillna({"group_failed": False, "status": "unknown", "bars": 0})


def _assign_request_groups(watchlist: DataFrame, group_size: int) -> DataFrame:
    """Assign each distinct ticker a `request_group`, using hash buckets to distribute the work."""
    if group_size < 1:
        raise ValueError("a group holds at least one symbol")
    spark = watchlist.sparkSession
    tickers = watchlist.select("ticker").dropna().distinct()
    tickers, count = materialize_with_count(tickers, new_scratch_path(spark, "symbols"))
    num_buckets = max(math.ceil(count / (group_size * _GROUPS_PER_BUCKET)), 1)
    bucket = pmod(xxhash64("ticker"), lit(num_buckets))
    row_index = row_number().over(Window.partitionBy(bucket).orderBy("ticker")) - 1
    assignments = tickers.withColumn(
        "request_group", floor(row_index / group_size) * num_buckets + bucket
    )
    return materialize(assignments, new_scratch_path(spark, "groups"))
