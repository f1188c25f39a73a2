import logging
import os
import uuid
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from barlake.plans.warehouse_load import load_warehouse
from barlake.schemas import BARS
from barlake.session import ConnectionConfig, overridden
from barlake.storage.catalog import (
    TableValidationError,
    create_database,
    require_min_row_ratio,
    publish_prices,
    qualify_table_name,
    register_lake,
    table_overwrite,
    table_scan,
    use_database,
)
from barlake.storage.files import child_names, exists
from barlake.storage.lake import append_bars, read_lake
from barlake.storage.partitioned import IncompatibleFolderError
from barlake.storage.scratch import (
    new_scratch_path,
    materialize,
    scratch_scope,
    get_shared_root,
)
from tests.builders import bar, read_data_files, table
from tests.compare import assert_rows
from tests.crashes import SimulatedCrash

# Synthetic employee records.
STAFF_ROWS = [("Ada", "Data", 4200), ("Ada", "Data", 4200), ("Bo", None, 2**40)]


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_load_overwrites_rows_and_schema_idempotently(spark, database, caplog):
    load_warehouse(spark, spark.range(5), database=database)
    with caplog.at_level(logging.INFO, "barlake"):
        for _ in range(2):
            df = load_warehouse(
                spark, STAFF_ROWS, ["name", "team", "salary"], database=database
            )
    assert df.dtypes == [("name", "string"), ("team", "string"), ("salary", "bigint")]
    assert_rows(df, STAFF_ROWS)
    assert spark.catalog.getTable(f"{database}.employees").tableType == "MANAGED"
    assert spark.catalog.currentDatabase() == "default"
    assert "Bo" in caplog.text


def test_load_rejects_tuples_without_column_names(spark, database):
    with pytest.raises(ValueError, match="column names"):
        load_warehouse(spark, STAFF_ROWS, database=database)


def test_tables_with_same_name_are_isolated_by_database(spark, database, folder):
    other_db = f"{database}_other"
    for name, row_count in ((database, 1), (other_db, 2)):
        create_database(spark, name, folder(f"it's {name}"))
        table_overwrite(spark.range(row_count), qualify_table_name(name, "numbers"))
    with use_database(spark, other_db):
        with use_database(spark, database):
            assert table_scan(spark, "numbers").count() == 1
        table_overwrite(spark.range(3), "numbers")
    create_database(spark, database)
    assert [
        table_scan(spark, f"{name}.numbers").count() for name in (database, other_db)
    ] == [1, 3]


def test_current_database_is_restored_after_error(spark, database):
    create_database(spark, database)
    with pytest.raises(AnalysisException), use_database(spark, database):
        table_scan(spark, "absent")
    assert spark.catalog.currentDatabase() == "default"


def list_tables_and_directories(spark, database):
    """Return the database's table names and the directory names under its location."""
    location = spark.catalog.getDatabase(database).locationUri
    tables = spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").collect()
    return [row.tableName for row in tables], child_names(spark, location)


def test_overwrite_can_read_from_target_table(spark, database):
    df = load_warehouse(spark, spark.range(5), database=database)
    table_overwrite(df.filter("id > 1"), f"{database}.Employees")
    assert_rows(spark.table(f"{database}.employees"), [(2,), (3,), (4,)])
    assert list_tables_and_directories(spark, database) == (
        ["employees"],
        ["employees"],
    )


@pytest.mark.parametrize("partition_by", [None, "digit"])
def test_failed_overwrite_preserves_existing_rows(spark, database, partition_by):
    original_df = load_warehouse(spark, spark.range(5), database=database)
    value = when(col("id") < 90, 1).otherwise(raise_error("made up for the test"))
    failing_df = spark.range(100).select(
        (col("id") % 10).alias("digit"), value.alias("value")
    )
    with pytest.raises(Exception, match="made up for the test"):
        table_overwrite(failing_df, f"{database}.employees", partition_by)
    for df in (original_df, spark.table(f"{database}.employees")):
        assert_rows(df, spark.range(5))
    assert list_tables_and_directories(spark, database) == (
        ["employees"],
        ["employees"],
    )


def test_readers_see_old_rows_until_validation_passes(spark, database):
    load_warehouse(
        spark, spark.range(5), database=database, check=require_min_row_ratio(1)
    )
    counts = []

    def check(new_df, old_df):
        counts.extend(
            df.count() for df in (new_df, old_df, spark.table(f"{database}.employees"))
        )

    assert (
        load_warehouse(spark, spark.range(10), database=database, check=check).count()
        == 10
    )
    assert counts == [10, 5, 5]
    with pytest.raises(TableValidationError, match="only 8 rows"):
        load_warehouse(
            spark, spark.range(8), database=database, check=require_min_row_ratio(0.9)
        )
    assert spark.table(f"{database}.employees").count() == 10
    assert list_tables_and_directories(spark, database) == (
        ["employees"],
        ["employees"],
    )


@pytest.mark.parametrize(
    ("before", "seen", "recovered"),
    [("SET TBLPROPERTIES", 5, 5), ("DROP TABLE", 5, 7), ("RENAME TO", 7, 7)],
)
def test_crash_during_table_swap_leaves_complete_version(
    spark, database, before, seen, recovered
):
    load_warehouse(spark, spark.range(5), database=database)
    table_name = f"{database}.employees"
    original_sql = spark.sql

    def run_sql_or_crash(statement, **kwargs):
        if before in statement:
            raise SimulatedCrash(before)
        return original_sql(statement, **kwargs)

    with patch.object(spark, "sql", run_sql_or_crash), pytest.raises(SimulatedCrash):
        table_overwrite(spark.range(7), table_name)
    assert_rows(table_scan(spark, table_name), spark.range(seen))
    with pytest.raises(TableValidationError):
        table_overwrite(spark.range(1), table_name, check=require_min_row_ratio(1))
    assert_rows(spark.table(table_name), spark.range(recovered))
    table_overwrite(spark.range(9), table_name)
    assert_rows(spark.table(table_name), spark.range(9))


def test_overwrite_does_not_replace_unmanaged_files(spark, database, folder):
    create_database(spark, database, folder("home"))
    spark.range(3).write.parquet(folder("home/numbers"))
    with pytest.raises(IncompatibleFolderError, match="knows no managed table"):
        table_overwrite(spark.range(1), f"{database}.numbers")
    assert spark.read.parquet(folder("home/numbers")).count() == 3
    assert list_tables_and_directories(spark, database) == ([], ["numbers"])


def test_republishing_overwrites_all_partitions(spark, database):
    publish_prices(table(spark, BARS, [bar("GONE", "2024-05-01")]), database)
    tickers = "0050", "A/W", "A/W", "ApA", "APA"
    bars = table(spark, BARS, [bar(ticker, "2024-05-01") for ticker in tickers])
    publish_prices(bars.toDF(*map(str.title, bars.columns)), database)
    published = spark.sql(f"SELECT * FROM {database}.daily_prices")
    assert set(published.columns) == set(BARS.names)
    assert_rows(published.select(*BARS.names), bars)
    assert spark.sql(f"SHOW PARTITIONS {database}.daily_prices").count() == 4


def test_register_lake_creates_external_table_and_picks_up_appends(
    spark, database, folder
):
    lake_path = folder("it's a lake")
    for tickers in (["0050", "A/W"], ["0050", "A U", "ApA", "APA"]):
        append_bars(
            table(spark, BARS, [bar(ticker, "2024-05-01") for ticker in tickers]),
            lake_path,
        )
        registered = register_lake(spark, lake_path, database)
        assert_rows(registered.select(*BARS.names), read_lake(spark, lake_path))
    files = read_data_files(lake_path)
    spark.sql(f"DROP TABLE {database}.daily_prices")
    assert read_data_files(lake_path) == files


def test_register_lake_accepts_equivalent_paths(spark, database, folder):
    append_bars(table(spark, BARS, [bar("A", "2024-05-01")]), folder("lake"))
    for path in (
        os.path.relpath(folder("lake")),
        folder("lake") + "/",
        "file:" + folder("lake"),
    ):
        assert register_lake(spark, path, database).count() == 1


def test_register_lake_does_not_replace_unrelated_table(spark, database, folder):
    bars = table(spark, BARS, [bar("A", "2024-05-01")])
    publish_prices(bars, database)
    append_bars(bars.union(bars), folder("lake"))
    with pytest.raises(IncompatibleFolderError, match="exists already"):
        register_lake(spark, folder("lake"), database)
    assert spark.table(f"{database}.daily_prices").count() == 1


@pytest.mark.parametrize("inside", ["_spark_metadata", "ticker=A%20U"])
def test_register_lake_rejects_incompatible_directory_layouts(
    spark, database, folder, inside
):
    Path(folder("lake"), inside).mkdir(parents=True)
    with pytest.raises(IncompatibleFolderError):
        register_lake(spark, folder("lake"), database)
    assert not spark.catalog.databaseExists(database)


def test_connection_config_maps_to_spark_settings():
    # Dummy endpoints; no connections are made.
    metastore = "thrift://catalog.example:9083"
    warehouse = "s3a://tables/"
    endpoint = "https://s3.example"
    assert ConnectionConfig(metastore, warehouse, endpoint).settings() == {
        "spark.sql.catalogImplementation": "hive",
        "spark.hadoop.hive.metastore.uris": metastore,
        "spark.sql.warehouse.dir": warehouse,
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
    assert ConnectionConfig().settings() == {}


def test_overridden_settings_are_restored(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    with pytest.raises(KeyError), overridden(spark, {set_key: 3, unset_key: 5}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("3", "5")
        raise KeyError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


def test_scratch_scope_cleans_up_only_its_own_paths(spark):
    outer_path = new_scratch_path(spark, "result")
    with pytest.raises(KeyError), scratch_scope():
        scoped_path = new_scratch_path(spark, "interim")
        materialize(materialize(spark.range(3), scoped_path), outer_path)
        raise KeyError
    assert exists(spark, outer_path) and not exists(spark, scoped_path)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
