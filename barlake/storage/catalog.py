"""Manage databases and Parquet tables in the session catalog."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barlake.functions.names import quoted
from barlake.operators.conform import lowercase_columns
from barlake.schemas import BARS
from barlake.storage.files import ManagedFolder, qualify_path, child, exists
from barlake.storage.partitioned import (
    IncompatibleFolderError,
    batched_listing,
    rebalance_by_partition,
    parallel_writes,
    validate_partition_names,
    check_not_stream_sink,
)
from barlake.storage.scratch import new_scratch_path

PRICE_TABLE = "daily_prices"

# Receives the staged data and the existing data, if any. Raises to reject the overwrite.
TableCheck = Callable[[DataFrame, DataFrame | None], None]

_STAGING_SUFFIX = "__next"
_APPROVED_PROPERTY = "barlake.approved"


class TableValidationError(ValueError):
    """Raised when staged data fails validation. The existing table is left unchanged."""


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or under the warehouse root."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location is None:
        spark.sql(statement, args={"name": quoted(name)})
    else:
        spark.sql(
            f"{statement} LOCATION :path", args={"name": quoted(name), "path": location}
        )


def scratch_database(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return a unique name and location for a scratch database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}", new_scratch_path(spark, prefix)


@contextmanager
def use_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily set the current database, restoring the previous one on exit."""
    previous_database = spark.catalog.currentDatabase()
    spark.sql("USE IDENTIFIER(:name)", args={"name": quoted(name)})
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database.strip("`"))


def qualify_table_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{quoted(database)}.{quoted(table)}"


def table_overwrite(
    df: DataFrame,
    table: str,
    partition_by: str | None = None,
    check: TableCheck | None = None,
) -> None:
    """Create a managed Parquet table, or overwrite both its data and its schema.

    The data is first written to a staging table in the same database, which is promoted only once
    the write completes and `check` passes. Until then readers see the old data, a failure leaves
    it intact, and `df` may be derived from the target table itself.

    The catalog cannot swap tables atomically, so the target briefly does not exist. If the job dies
    at that point, `table_scan` reads the staging table and the next overwrite completes the swap.
    """
    spark = df.sparkSession
    database, name = _resolve_table_name(spark, table)
    target = qualify_table_name(database, name)
    for staging_table in _list_approved_staging_tables(spark, database, name):
        _promote_staging_table(spark, staging_table, target)
    database_uri = spark.catalog.getDatabase(quoted(database)).locationUri
    target_exists = spark.catalog.tableExists(target)
    _check_location_available(
        spark, target if target_exists else None, child(database_uri, name)
    )

    staging_dir = ManagedFolder(spark, database_uri, f"{name}{_STAGING_SUFFIX}")
    staging_table = qualify_table_name(database, staging_dir.name)
    try:
        _create_table(df, staging_table, partition_by)
        if check:
            check(
                spark.table(staging_table),
                spark.table(target) if target_exists else None,
            )
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        staging_dir.remove()
        raise
    spark.sql(
        f"ALTER TABLE {staging_table} SET TBLPROPERTIES ('{_APPROVED_PROPERTY}' = 'true')"
    )
    _promote_staging_table(spark, staging_table, target)


def require_min_row_ratio(min_ratio: float) -> TableCheck:
    """Return a check that rejects data with fewer than `min_ratio` times the current row count."""

    def check_row_count(new_df: DataFrame, old_df: DataFrame | None) -> None:
        if old_df is not None and (new_count := new_df.count()) < min_ratio * (
            old_count := old_df.count()
        ):
            raise TableValidationError(
                f"the new version has only {new_count} rows, the table {old_count}"
            )

    return check_row_count


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a table, falling back to its approved staging table if a swap was interrupted."""
    try:
        return spark.table(table)
    except AnalysisException:
        staging_tables = _list_approved_staging_tables(
            spark, *_resolve_table_name(spark, table)
        )
        return spark.table(staging_tables[0] if staging_tables else table)


def publish_prices(
    bars: DataFrame,
    database: str,
    table: str = PRICE_TABLE,
    location: str | None = None,
    check: TableCheck | None = None,
) -> DataFrame:
    """Publish bars as a catalog table partitioned by ticker, and return that table.

    Column names are lowercased because some SQL engines only support lowercase names.
    """
    spark = bars.sparkSession
    create_database(spark, database, location)
    with batched_listing(spark):
        table_overwrite(
            lowercase_columns(bars),
            qualify_table_name(database, table),
            "ticker",
            check,
        )
    return table_scan(spark, qualify_table_name(database, table))


def register_lake(
    spark: SparkSession,
    path: str,
    database: str,
    table: str = PRICE_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Register a lake as an external table, without copying data, and return that table.

    Rerun after each load to register partitions for new symbols. Readers access the lake's files
    directly, so unlike a published copy this table can be incomplete while the lake is rewritten.
    """
    # The catalog would resolve a relative path against the database location.
    path = qualify_path(spark, path)
    check_not_stream_sink(spark, path)
    validate_partition_names(spark, path)
    name = qualify_table_name(database, table)
    comment = f"The price lake at {path}"
    create_database(spark, database, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({BARS.toDDL()}) USING parquet "
        "PARTITIONED BY (ticker) LOCATION :path COMMENT :note",
        args={"name": name, "path": path, "note": comment},
    )
    if spark.catalog.getTable(name).description != comment:
        raise IncompatibleFolderError(f"{name} exists already and does not show {path}")
    if exists(spark, path):
        with batched_listing(spark):
            spark.catalog.recoverPartitions(name)
    return table_scan(spark, name)


def _resolve_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    """Parse a table identifier into (database, table), defaulting to the current database."""
    identifier = (
        spark._jsparkSession.sessionState().sqlParser().parseTableIdentifier(table)
    )
    db_option = identifier.database()
    database = (
        db_option.get()
        if db_option.isDefined()
        else spark.catalog.currentDatabase().strip("`")
    )
    return database, identifier.table().lower()


def _check_location_available(
    spark: SparkSession, table: str | None, path: str
) -> None:
    """Check that staged files can be moved to `path`. Only dropping a managed table frees it."""
    table_type = spark.catalog.getTable(table).tableType if table else None
    if table_type == "VIEW":
        raise IncompatibleFolderError(f"{table} is a view")
    if table_type != "MANAGED" and exists(spark, path):
        raise IncompatibleFolderError(
            f"{path} exists, but the catalog knows no managed table there"
        )


def _create_table(df: DataFrame, table: str, partition_by: str | None) -> None:
    if partition_by is None:
        df.write.format("parquet").saveAsTable(table)
        return
    with parallel_writes(df.sparkSession):
        writer = rebalance_by_partition(df, partition_by).write.partitionBy(
            partition_by
        )
        writer.format("parquet").saveAsTable(table)


def _list_approved_staging_tables(
    spark: SparkSession, database: str, name: str
) -> list[str]:
    """List complete, validated staging tables. Any others are in progress or abandoned."""
    rows = spark.sql(
        f"SHOW TABLES IN {quoted(database)} LIKE '*{_STAGING_SUFFIX}_*'"
    ).collect()
    staging_names = [
        row.tableName
        for row in rows
        if row.tableName.rpartition(_STAGING_SUFFIX)[0] == name
    ]
    return [
        table
        for table in (
            qualify_table_name(database, staging_name) for staging_name in staging_names
        )
        if spark.sql(f"SHOW TBLPROPERTIES {table} ('{_APPROVED_PROPERTY}')")
        .first()
        .value
        == "true"
    ]


def _promote_staging_table(spark: SparkSession, staging_table: str, table: str) -> None:
    """Swap in the staging table. Drops the target like Spark's overwrite, but after the write."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
    # On rename, the in-memory catalog loses partitions whose paths need escaping.
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if is_in_memory and _is_partitioned(spark, table):
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    description = spark.sql(f"DESCRIBE TABLE {table}").collect()
    return any(row.col_name == "# Partition Information" for row in description)
