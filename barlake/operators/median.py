"""Exact integer medians for groups of any size.

Spark's built-in `median` collects all of a group's distinct values in one task. This module uses
radix selection: a histogram of the leading bits locates the bucket holding each middle value, and
only that bucket is refined. The radix limits how many buckets a task handles per group.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, posexplode, shiftright

DIGIT_BITS = 18


def exact_medians(
    counts: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    digit_bits: int = DIGIT_BITS,
) -> DataFrame:
    """Compute the per-group `median` of a bigint column, with `weight_col` as each row's frequency.

    For an even count, the median is the mean of the two middle values. Null values are ignored.
    The group column must not be null; wrap it in a struct to treat null as its own group.
    """
    counts = counts.filter(col(value_col).isNotNull())
    min_value, max_value = counts.agg(F.min(value_col), F.max(value_col)).first()
    shifts = _get_radix_shifts((max_value or 0) - (min_value or 0), digit_bits)

    def build_histogram(shift: int) -> DataFrame:
        bucket = shiftright(value_col, shift).alias("bucket")
        return counts.groupBy(group_col, bucket).agg(F.sum(weight_col).alias("size"))

    total = F.sum("size").over(Window.partitionBy(group_col))
    median_ranks = array(shiftright(col("total") - 1, 1), shiftright("total", 1))
    buckets = build_histogram(shifts[0]).withColumn("total", total)
    median_buckets = _select_rank_buckets(
        buckets.select("*", posexplode(median_ranks).alias("half", "rank")), group_col
    )
    for coarse_shift, fine_shift in zip(shifts, shifts[1:]):
        buckets = build_histogram(fine_shift).withColumn(
            "parent", shiftright("bucket", coarse_shift - fine_shift)
        )
        parent_buckets = median_buckets.withColumnRenamed("bucket", "parent")
        median_buckets = _select_rank_buckets(
            buckets.join(parent_buckets, [group_col, "parent"]), group_col
        )
    median = avg(col("bucket").cast("decimal(20, 0)"))
    return median_buckets.groupBy(group_col).agg(median.cast("double").alias("median"))


def _get_radix_shifts(value_range: int, digit_bits: int) -> list[int]:
    """Return the right shift in bits for each pass. Smaller value ranges need fewer passes."""
    num_passes = max(1, math.ceil(value_range.bit_length() / digit_bits))
    bits_per_pass = math.ceil(value_range.bit_length() / num_passes)
    return [bits_per_pass * i for i in reversed(range(num_passes))]


def _select_rank_buckets(buckets: DataFrame, group_col: str) -> DataFrame:
    """Select the bucket containing each target rank and make the rank relative to that bucket."""
    bucket_window = Window.partitionBy(group_col, "half").orderBy("bucket")
    preceding_count = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    ranked = buckets.withColumn("rank", col("rank") - preceding_count)
    matching_buckets = ranked.filter((col("rank") >= 0) & (col("rank") < col("size")))
    return matching_buckets.select(group_col, "half", "bucket", "rank")
