"""Warehouse job: publish rows as a managed table and verify that they can be read back."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake.plans.reporting import format_rows, reporting_failure
from barlake.sources.literal import rows_to_dataframe
from barlake.storage.catalog import (
    TableCheck,
    create_database,
    table_overwrite,
    table_scan,
    use_database,
)

log = logging.getLogger(__name__)

# Database and table names that SQL consumers use to query the staff table.
DATABASE = "my_data_warehouse"
TABLE = "employees"

SHOWN_ROWS = 20


def load_warehouse(
    spark: SparkSession,
    data: DataFrame | Iterable[Sequence],
    columns: Sequence[str] | None = None,
    *,
    database: str = DATABASE,
    table: str = TABLE,
    location: str | None = None,
    check: TableCheck | None = None,
) -> DataFrame:
    """Overwrite a table with `data`, creating its database if needed, and read it back by name.

    `data` is a DataFrame, or tuples with inferred types and names from `columns`. Individual rows
    are not validated or filtered. If the write or the table-level `check` fails, the existing
    table is left unchanged. The session's current database is restored afterwards.
    """
    if not isinstance(data, DataFrame):
        if columns is None:
            raise ValueError("tuples need column names")
        data = rows_to_dataframe(spark, data, columns)
    with reporting_failure(f"publish {database}.{table}"):
        create_database(spark, database, location)
        with use_database(spark, database):
            table_overwrite(data, table, check=check)
            stored_df = table_scan(spark, table)
        log.info(
            "%s.%s begins with:\n%s",
            database,
            table,
            format_rows(stored_df.take(SHOWN_ROWS)),
        )
    return stored_df
