import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from barlake.functions.days import interval_start, microseconds, week_start
from barlake.functions.numbers import finite, nan_to_null, whole_number
from barlake.operators.adjust import adjust_prices
from barlake.operators.conform import (
    SchemaError,
    conform_bars,
    lowercase_columns,
    select_columns,
    tag_symbol,
    union_all,
)
from barlake.operators.filters import trailing_period, filter_by_watchlist
from barlake.schemas import BARS, HISTORY, TICKS
from barlake.sources.literal import rows_to_dataframe
from tests.builders import bar, table
from tests.compare import assert_rows

STAFF_COLUMNS = ["name", "team", "salary"]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (12.9, (12.9, 12.9, 12)),
        (-12.9, (-12.9, -12.9, -12)),
        (2.0**63, (2.0**63, 2.0**63, None)),
        (-(2.0**63), (-(2.0**63), -(2.0**63), -(2**63))),
        (math.inf, (None, math.inf, None)),
        (math.nan, (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_numeric_helpers_handle_edge_cases(spark, value, expected):
    df = spark.range(1).select(lit(value).cast("double").alias("x"))
    assert_rows(df.select(finite("x"), nan_to_null("x"), whole_number("x")), [expected])


def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone_with_clock_changes):
    pre_dst = datetime(2024, 3, 10, 1, 59, 59, 999999)
    in_dst_gap = datetime(2024, 3, 10, 2, 34, 59)
    ticks = table(spark, TICKS, [{"traded_at": pre_dst, "received_at": in_dst_gap}])
    actual = ticks.select(
        interval_start(col("received_at"), 5),
        microseconds(col("received_at") - col("traded_at")),
    )
    assert_rows(actual, [(datetime(2024, 3, 10, 2, 30), 2099_000001)])


def test_week_starts_on_monday_across_year_boundary(spark):
    actual = spark.range(1).select(
        *(week_start(lit(date(2023, 1, day))) for day in (1, 2))
    )
    assert_rows(actual, [(date(2022, 12, 26), date(2023, 1, 2))])


def test_infers_schema_from_tuples(spark):
    staff = rows_to_dataframe(
        spark, [("Ada", "Data", 4200), ("Bo", None, 2**40)], STAFF_COLUMNS
    )
    assert staff.dtypes == [
        ("name", "string"),
        ("team", "string"),
        ("salary", "bigint"),
    ]


def test_rejects_tuples_of_wrong_length(spark):
    with pytest.raises(ValueError, match="expected 3 values"):
        rows_to_dataframe(spark, [("Ada", "Data")], STAFF_COLUMNS)


def test_lowercase_columns_rejects_name_collisions(spark):
    with pytest.raises(SchemaError, match="close"):
        lowercase_columns(spark.sql("SELECT 1 Close, 2 close"))


def test_select_columns_preserves_order_and_handles_special_characters(spark):
    df = spark.range(1).select(lit(1).alias("a.b"), lit(2).alias("c`d"), "id")
    assert_rows(select_columns(df, ["c`d", "a.b"]), [(2, 1)])
    with pytest.raises(SchemaError, match="missing columns: volume"):
        select_columns(df, ["id", "volume"])


def test_conforms_provider_data_to_lake_schema(spark):
    provider_df = spark.sql(
        "SELECT 7.9D Volume, 1 Low, 4 High, 2 Open, double('NaN') Close, 0 Extra, "
        "TIMESTAMP_NTZ'2024-05-31 00:00:00' Date"
    )
    bars = conform_bars(tag_symbol(provider_df, "0050"))
    assert bars.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BARS
    ]
    assert_rows(bars, [("2024-05-31", "0050", None, 2.0, 4.0, 1.0, 7)])


def test_union_all_matches_by_name_and_keeps_duplicates(spark):
    left_df = spark.sql("SELECT 1 a, 2 b")
    right_df = spark.sql("SELECT 5 c, 4 b, 3 a")
    assert_rows(
        union_all([left_df, right_df, left_df]), [(1, 2, None), (1, 2, None), (3, 4, 5)]
    )
    with pytest.raises(ValueError):
        union_all([])


@pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz"])
def test_trailing_period_clamps_to_month_end(spark, kind):
    days = ["2024-02-29", "2024-03-01", "2024-03-31", "2024-04-01"]
    bars = table(spark, BARS, [bar("A", day) for day in days])
    typed_bars = bars.withColumn("moment", col("date").cast(kind))
    actual = trailing_period(typed_bars, date(2024, 3, 31), column="moment")
    assert_rows(actual.select("date"), [("2024-03-01",), ("2024-03-31",)])


def test_filter_by_watchlist_accepts_list_or_dataframe(spark):
    bars = table(
        spark, BARS, [bar(ticker, "2024-05-01") for ticker in ("A", "A", "a", "A ", "")]
    )
    tickers = ["A", "A", "", "ABSENT", None]
    for watchlist in (tickers, rows_to_dataframe(spark, zip(tickers), "ticker string")):
        actual = filter_by_watchlist(bars, watchlist)
        assert actual.columns == bars.columns
        assert_rows(actual.select("ticker"), [("A",), ("A",), ("",)])
    with pytest.raises(TypeError):
        filter_by_watchlist(bars, "A")


@pytest.mark.parametrize(
    ("close", "adj_close", "expected"),
    [
        (10.0, 5.0, (5.0, 4.0, 6.0, None)),
        (10.0, 10.0, (10.0, 8.0, 12.0, None)),
        (0.0, 5.0, (5.0, None, None, None)),
        (None, 5.0, (5.0, None, None, None)),
        (10.0, math.inf, (None, None, None, None)),
    ],
)
def test_adjust_prices_applies_adjustment_factor(spark, close, adj_close, expected):
    row = {"open": 8.0, "high": 12.0, "low": math.nan, "volume": 3}
    bars = table(spark, HISTORY, [{**row, "close": close, "adj_close": adj_close}])
    adjusted = adjust_prices(bars).select("close", "open", "high", "low", "volume")
    assert_rows(adjusted, [(*expected, 3)])
