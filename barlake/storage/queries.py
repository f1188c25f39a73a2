"""Predefined queries that write input tables to storage and read back the result.

Each query uses new directories and databases under the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from barlake import defaults
from barlake.audit.copies import symbol_storage_stats
from barlake.schemas import BAR_COLUMNS
from barlake.sources.tables import read_table
from barlake.storage import catalog, lake, maintenance, refiling
from barlake.storage.partitioned import restore_empty_partition_key
from barlake.storage.scratch import new_scratch_path


def partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed loads and then an empty load to a lake, and return its contents."""
    path = _create_stored_lake(spark, data_dir)
    landed_df = read_table(spark, data_dir, "landed_bars")
    lake.append_bars(landed_df, path)
    lake.append_bars(landed_df.limit(0), path)
    return lake.read_lake(spark, path)


def lake_watchlist_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the March bars for watchlist symbols from a lake, with exact duplicates counted."""
    path = _create_stored_lake(spark, data_dir)
    watchlists = read_table(spark, data_dir, "watchlists")
    return lake.read_watchlist_month(spark, path, watchlists, defaults.LAKE_AS_OF)


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a price table from the stored prices, upsert all landed loads, and return it."""
    path = new_scratch_path(spark, "prices")
    lake.bootstrap_price_table(read_table(spark, data_dir, "stored_prices"), path)
    lake.upsert_loads(read_table(spark, data_dir, "landed_bars"), path)
    return lake.read_price_table(spark, path)


def reload_split_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the full history of symbols that split in May, and return the lake's contents."""
    path = _create_stored_lake(spark, data_dir)
    actions = read_table(spark, data_dir, "corporate_actions")
    history = read_table(spark, data_dir, "bar_history")
    date_range = defaults.MONTH_START, defaults.AS_OF
    maintenance.reload_split_symbols(spark, path, actions, history, *date_range)
    return lake.read_lake(spark, path)


def refile_renamed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap bars from retired tickers to current tickers, and return the lake's contents."""
    path = _create_stored_lake(spark, data_dir)
    refiling.refile_renamed_symbols(
        spark, path, read_table(spark, data_dir, "symbol_changes")
    )
    return refiling.read_remapped_lake(spark, path)


def publish_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored prices as a catalog table and return per-symbol partition statistics."""
    database, location = catalog.scratch_database(spark, "market")
    stored_df = read_table(spark, data_dir, "stored_prices")
    published_df = catalog.publish_prices(stored_df, database, location=location)
    return symbol_storage_stats(restore_empty_partition_key(published_df, "ticker"))


def register_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a lake of the stored prices as an external table and return the table's rows."""
    database, location = catalog.scratch_database(spark, "market")
    table_df = catalog.register_lake(
        spark, _create_stored_lake(spark, data_dir), database, location=location
    )
    return restore_empty_partition_key(table_df, "ticker").select(*BAR_COLUMNS)


def create_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the symbol changes to a table, rerun database creation, and read the table back."""
    database, table = _create_stored_table(spark, data_dir, "symbol_changes")
    catalog.create_database(spark, database)
    return catalog.table_scan(spark, table)


def use_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the current database and read the watchlists table by its unqualified name."""
    database, _ = _create_stored_table(spark, data_dir, "watchlists")
    with catalog.use_database(spark, database):
        return catalog.table_scan(spark, "watchlists")


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored prices table's data and schema with the bar history, and return it."""
    _, table = _create_stored_table(spark, data_dir, "stored_prices")
    catalog.table_overwrite(read_table(spark, data_dir, "bar_history"), table)
    return catalog.table_scan(spark, table)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corporate actions to a managed table and read it by its qualified name."""
    _, table = _create_stored_table(spark, data_dir, "corporate_actions")
    return catalog.table_scan(spark, table)


def _create_stored_lake(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "lake")
    lake.append_bars(read_table(spark, data_dir, "stored_prices"), path)
    return path


def _create_stored_table(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, str]:
    database, location = catalog.scratch_database(spark, "market")
    catalog.create_database(spark, database, location)
    table = catalog.qualify_table_name(database, name)
    catalog.table_overwrite(read_table(spark, data_dir, name), table)
    return database, table
