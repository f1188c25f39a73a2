import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from barlake.audit.copies import approx_lake_redundancy
from barlake.audit.trades import QUANTILES, approx_trade_quantiles
from barlake.operators.median import exact_medians
from barlake.operators.summary import (
    hit_ratio,
    hit_ratio_estimate,
    file_row_id,
    preview,
    random_sample,
)
from barlake.schemas import TICKS
from barlake.session import overridden
from tests.builders import table
from tests.compare import assert_rows


def test_hit_ratio_gives_monte_carlo_estimate_of_pi(spark):
    x, y = (xxhash64("id", lit(axis)) / 2.0**63 for axis in "xy")
    result = hit_ratio(spark.range(1_000_000), x * x + y * y <= 1).first()
    assert result.samples == 1_000_000
    assert 4 * result.ratio == pytest.approx(math.pi, abs=0.007)


def test_null_condition_counts_as_sample_but_not_hit(spark):
    df = spark.sql("SELECT * FROM VALUES (1), (5), (NULL), (1) AS numbers(x)")
    assert_rows(hit_ratio(df, "x < 2"), [(4, 2, 0.5)])


@pytest.fixture
def digits(spark):
    return spark.range(200_000, numPartitions=3).select((col("id") % 10).alias("x"))


@pytest.fixture
def read_digits(spark, digits, folder):
    digits.write.option("parquet.block.row.count.limit", 5000).parquet(folder("digits"))
    return lambda: spark.read.parquet(folder("digits"))


def test_hit_ratio_estimate_is_within_error_bounds(digits, read_digits):
    for df, row_id in ((digits, None), (read_digits(), file_row_id())):
        samples, hits, ratio, std_error = hit_ratio_estimate(
            df, "x < 3", 0.05, 7, row_id
        ).first()
        assert abs(samples - 10_000) < 5 * math.sqrt(10_000)
        assert ratio == hits / samples
        assert std_error == pytest.approx(math.sqrt(ratio * (1 - ratio) / samples))
        assert abs(ratio - 0.3) < 5 * std_error


def test_seeded_sampling_is_independent_of_file_splits(spark, read_digits):
    def estimate(seed):
        return hit_ratio_estimate(
            read_digits(), "x < 3", 0.05, seed, file_row_id()
        ).first()

    baseline = estimate(7)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert estimate(7) == baseline
    assert estimate(8) != baseline


def test_random_sample_handles_boundary_rates_and_rejects_invalid_rate(read_digits):
    for row_id in (None, file_row_id()):
        assert random_sample(read_digits(), 0, 1, row_id).count() == 0
        assert random_sample(read_digits(), 1, 1, row_id).count() == 200_000
    with pytest.raises(ValueError):
        random_sample(read_digits(), 1.5, seed=1)


def test_preview_supports_non_orderable_columns(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "999 - id AS n", "map(1, id) AS unordered"
    )
    preview_rows = preview(df, 3, ["n"]).collect()
    assert [(row.position, row.n) for row in preview_rows] == [(1, 0), (2, 1), (3, 2)]
    assert [row.position for row in preview(df, 2).collect()] == [1, 2]


@pytest.mark.parametrize(("digit_bits", "span"), [(18, 2**63), (18, 1), (3, 200)])
def test_exact_medians_match_sort_based_reference(spark, digit_bits, span):
    rng = random.Random(span)
    rows = [
        (rng.randrange(25), rng.randrange(-span, span), rng.choice([1, 1, 4]))
        for _ in range(150)
    ]
    rows += [(25, -span, 1), (25, span - 1, 1), (26, None, 3), (25, None, 5)]
    groups = defaultdict(list)
    for key, value, weight in rows:
        if value is not None:
            groups[key] += [Fraction(value)] * weight
    counts_df = spark.createDataFrame(rows, "team int, value bigint, weight bigint")
    actual = exact_medians(counts_df, "team", "value", "weight", digit_bits).collect()
    assert dict(actual) == {
        key: float(statistics.median(values)) for key, values in groups.items()
    }


def test_trade_quantiles_are_observed_sizes_within_rank_tolerance(spark):
    rng = random.Random(0)
    sizes_by_ticker = {
        "BUSY": [int(rng.lognormvariate(5, 2)) + 1 for _ in range(120_000)],
        "ONE": [7],
        "HUGE": [2**53 + 1, 2**62 + 1, 2**62 + 3],
    }
    trades = [
        (ticker, shares)
        for ticker, sizes in sizes_by_ticker.items()
        for shares in sizes
    ]
    trades += [
        (ticker, shares) for ticker in ("ONE", "NONE") for shares in (None, 0, -4)
    ]
    ticks_df = table(
        spark, TICKS, ({"ticker": ticker, "shares": size} for ticker, size in trades)
    )
    actual = {
        row.ticker: row
        for row in approx_trade_quantiles(ticks_df.repartition(5)).collect()
    }
    assert set(actual) == set(sizes_by_ticker)
    for ticker, sizes in sizes_by_ticker.items():
        assert actual[ticker].trades == len(sizes)
        for name, quantile in QUANTILES.items():
            estimate = actual[ticker][name]
            assert estimate in sizes
            assert (
                sum(size < estimate for size in sizes)
                <= (quantile + 0.002) * len(sizes) + 1
            )
            assert (
                sum(size <= estimate for size in sizes)
                >= (quantile - 0.002) * len(sizes) - 1
            )


def test_redundancy_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    bars_df = spark.range(120_000).selectExpr(
        "string(DATE'2024-01-01' + int(id % 40)) AS date", "string(id DIV 40) AS ticker"
    )
    bars_df = bars_df.union(spark.sql("SELECT * FROM VALUES ('', ''), ('', ' ')"))
    base, tripled = (
        {row.month: row for row in approx_lake_redundancy(df).collect()}
        for df in (bars_df, bars_df.union(bars_df).union(bars_df).repartition(3))
    )
    expected = {"2024-01": (93_000, 3000), "2024-02": (27_000, 3000), "": (2, 2)}
    expected[None] = 120_002, 3002
    assert set(base) == set(expected)
    for month, (n, num_symbols) in expected.items():
        assert (base[month].row_count, tripled[month].row_count) == (n, 3 * n)
        assert (
            base[month].approx_bars
            == tripled[month].approx_bars
            == pytest.approx(n, rel=0.05)
        )
        assert (
            base[month].approx_symbols == tripled[month].approx_symbols == num_symbols
        )
        assert tripled[month].copies_per_bar == 3 * n / tripled[month].approx_bars
