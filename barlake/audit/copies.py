"""Measure duplication and find conflicting duplicates in an append-only lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from barlake.functions.bars import is_empty_bar
from barlake.functions.numbers import finite
from barlake.operators.versions import count_row_copies
from barlake.schemas import BAR_KEY

# A theta sketch is exact up to its size of 2^14 distinct values, and within about 0.8% beyond that.
_SKETCH_BITS = 14


def conflicting_copies(stored: DataFrame) -> DataFrame:
    """Return bars stored in more than one version, with the range of their closes and volumes."""
    bar_stats = (
        count_row_copies(stored)
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min(finite("close")).alias("min_close"),
            F.max(finite("close")).alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
    )
    return bar_stats.filter(col("versions") > 1)


def symbol_storage_stats(stored: DataFrame) -> DataFrame:
    """Return each symbol's stored date range and its counts of rows, days and empty rows."""
    daily_counts = stored.groupBy(*BAR_KEY).agg(
        count("*").alias("row_count"), count_if(is_empty_bar()).alias("empty_rows")
    )
    return daily_counts.groupBy("ticker").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("empty_rows").alias("empty_rows"),
    )


def approx_lake_redundancy(stored: DataFrame) -> DataFrame:
    """Estimate the copies per bar by month, with a grand total row whose month is null.

    Runs in a single pass and shuffles only sketches. A theta sketch retains the smallest hashes,
    so its distinct count is unaffected by duplicates or row order.
    """
    monthly_sketches = stored.groupBy(substring("date", 1, 7).alias("month")).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        theta_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("symbols"),
    )
    estimates = monthly_sketches.rollup("month").agg(
        F.sum("row_count").alias("row_count"),
        theta_sketch_estimate(theta_union_agg("bars", _SKETCH_BITS)).alias(
            "approx_bars"
        ),
        theta_sketch_estimate(theta_union_agg("symbols", _SKETCH_BITS)).alias(
            "approx_symbols"
        ),
    )
    return estimates.withColumn("copies_per_bar", col("row_count") / col("approx_bars"))
