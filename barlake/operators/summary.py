"""Row counts, ratios and previews for any DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

_RANDOM_BITS = 53


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, including duplicates and empty bars."""
    return df.agg(count("*").alias("row_count"))


def hit_ratio(df: DataFrame, condition: Column | str) -> DataFrame:
    """Return a single row with the row count (`samples`), match count (`hits`) and their `ratio`.

    A null condition does not count as a hit. The ratio is null for empty input.
    """
    condition = expr(condition) if isinstance(condition, str) else condition
    counts = df.agg(count("*").alias("samples"), count_if(condition).alias("hits"))
    return counts.withColumn("ratio", try_divide("hits", "samples"))


def hit_ratio_estimate(
    df: DataFrame,
    condition: Column | str,
    rate: float,
    seed: int,
    row_id: Column | None = None,
) -> DataFrame:
    """Compute `hit_ratio` on a `random_sample` and add the standard error of the ratio."""
    estimate = hit_ratio(random_sample(df, rate, seed, row_id), condition)
    variance = try_divide(col("ratio") * (1 - col("ratio")), "samples")
    return estimate.withColumn("std_error", sqrt(variance))


def random_sample(
    df: DataFrame, rate: float, seed: int, row_id: Column | None = None
) -> DataFrame:
    """Sample each row independently with probability `rate`.

    With a unique `row_id`, the same seed gives the same sample regardless of cluster size.
    Without one, the sample also depends on how the rows are partitioned.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the sampling rate must be from 0 to 1, not {rate}")
    if row_id is None:
        return df.sample(fraction=float(rate), seed=seed)
    row_hash = shiftrightunsigned(xxhash64(lit(seed), row_id), 64 - _RANDOM_BITS)
    return df.filter(row_hash < int(rate * 2**_RANDOM_BITS))


def file_row_id() -> Column:
    """Return a unique ID for each row read directly from Parquet, including duplicate rows."""
    return struct("_metadata.file_path", "_metadata.row_index")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows, numbered by `position`. Without `order_by`, rows are arbitrary.

    Each task keeps only its local top `n`, which avoids a global sort.
    """
    top_rows = (df.orderBy(*order_by) if order_by else df).limit(n)
    window = Window.orderBy(*order_by or [lit(0)])
    return top_rows.select(row_number().over(window).alias("position"), "*")
