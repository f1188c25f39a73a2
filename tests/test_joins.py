import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from barlake.operators.filters import filter_daily_by_watchlist, filter_by_watchlist
from barlake.operators.joins import filter_by_keys, skew_join
from barlake.operators.profiles import build_key_profile
from barlake.operators.trades import daily_bars
from barlake.session import overridden
from barlake.sources.tables import read_table
from tests.builders import get_executed_plan
from tests.compare import assert_rows

KEY_PROFILE_SCHEMA = "key bigint, key_rows bigint"


@pytest.fixture
def skewed(spark):
    """Skewed rows: half share one join key, and some keys are null or missing from the lookup."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 40)
    return spark.range(4000, numPartitions=8).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(60).select(
        (col("id") % 30).alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", [(), ("id",)])
def test_salted_join_matches_plain_join(no_broadcasts, skewed, lookup, how, spread_by):
    joined_df = skew_join(
        skewed, lookup, "key", how, spread_by=spread_by, rows_per_task=100
    )
    assert joined_df.columns[:2] == ["id", "key"]
    assert_rows(joined_df, skewed.join(lookup, "key", how).select(*joined_df.columns))


@pytest.mark.parametrize("spread_by", [(), ("id",)])
def test_hot_key_is_distributed_across_tasks(
    spark, no_broadcasts, skewed, lookup, spread_by
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        coalesced_df = skewed.coalesce(1)
        joined_df = skew_join(
            coalesced_df, lookup, "key", spread_by=spread_by, rows_per_task=50
        )
        tasks = joined_df.groupBy(spark_partition_id()).count().collect()
    assert (
        max(task["count"] for task in tasks) < sum(task["count"] for task in tasks) / 3
    )


def test_small_table_is_broadcast_without_salting(skewed, lookup):
    plan = get_executed_plan(skew_join(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_keys_are_broadcast_only_if_measured_size_is_within_threshold(spark, skewed):
    few_keys = spark.range(100_000).select((col("id") % 3).alias("key"))
    many_keys = spark.range(100_000).select(col("id").alias("key"))
    profile = spark.createDataFrame([(0, 10**6)], KEY_PROFILE_SCHEMA)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "_salt" not in get_executed_plan(
            filter_by_keys(skewed, few_keys, "key", profile)
        )
        assert "_salt" in get_executed_plan(
            filter_by_keys(skewed, many_keys, "key", profile)
        )
        assert "Broadcast" not in get_executed_plan(
            filter_by_keys(skewed, many_keys, "key")
        )
        assert_rows(
            filter_by_keys(skewed, many_keys, "key", profile),
            skewed.filter("key IS NOT NULL"),
        )


def test_key_profile_contains_only_hot_keys(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 10 != 1, col("id"))
    profile = dict(
        build_key_profile(
            spark.range(3_000_000).select(key.alias("key")), "key"
        ).collect()
    )
    assert profile == pytest.approx({-1: 1_000_000, None: 200_000}, rel=0.25)


@pytest.mark.parametrize(
    "estimates", [[], [(5, 10**15), (None, 900)], [(0, 60), (0, 60)]]
)
def test_stale_or_duplicated_profile_does_not_change_result(
    spark, no_broadcasts, skewed, lookup, estimates
):
    profile = spark.createDataFrame(estimates, KEY_PROFILE_SCHEMA)
    joined_df = skew_join(
        skewed, lookup, "key", "left", rows_per_task=100, profile=profile
    )
    assert_rows(
        joined_df, skewed.join(lookup, "key", "left").select(*joined_df.columns)
    )
    assert ("_salt" in get_executed_plan(joined_df)) == bool(estimates)


def test_input_is_scanned_once_with_stored_profile(
    spark, no_broadcasts, awkward_dir, folder
):
    ticks, watchlists = (
        read_table(spark, awkward_dir, name) for name in ("ticks", "watchlists")
    )
    base_profile = build_key_profile(ticks, "ticker", rows_per_task=10)
    base_profile.withColumn("key_rows", col("key_rows") * 10**5).write.parquet(
        folder("profile")
    )
    profile = spark.read.parquet(folder("profile"))

    # Evaluating these rows raises, so building the query must not trigger a scan.
    failing_df = ticks.withColumn("ticker", raise_error("looked at").cast("string"))
    filter_by_watchlist(failing_df, watchlists, profile)

    filtered_df = filter_by_watchlist(ticks, watchlists, profile)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(filtered_df)
    assert "_salt" in plan and plan.count("ticks.parquet") == 1
    assert_rows(
        filtered_df, ticks.join(watchlists, "ticker", "semi").select(*ticks.columns)
    )


def test_derived_input_is_computed_once_without_profile(
    spark, no_broadcasts, skewed, lookup
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    joined_df = skew_join(
        skewed.mapInArrow(count_rows, skewed.schema), lookup, "key", rows_per_task=100
    )
    assert "_salt" in get_executed_plan(joined_df)
    assert row_counter.value == skewed.count()


def test_trades_are_scanned_once_regardless_of_watchlist_size(
    spark, no_broadcasts, awkward_dir
):
    ticks, watchlists = (
        read_table(spark, awkward_dir, name) for name in ("ticks", "watchlists")
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(
            filter_daily_by_watchlist(daily_bars(ticks), watchlists)
        )
    assert plan.count("ticks.parquet") == 1 and "_salt" not in plan
