"""Read input tables from a data directory containing one `<name>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.operators.conform import lowercase_columns, select_columns
from barlake.storage.files import child

# Wide-format downloads are omitted because their columns depend on the requested symbols.
TABLE_SCHEMAS = {
    "bar_history": schemas.HISTORY,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "landed_bars": schemas.LANDED_BARS,
    "load_runs": schemas.LOAD_RUNS,
    "provider_replies": schemas.REPLIES,
    "staff": schemas.STAFF,
    "stored_prices": schemas.BARS,
    "symbol_changes": schemas.SYMBOL_CHANGES,
    "ticks": schemas.TICKS,
    "watchlists": schemas.WATCHLISTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table stored as a single Parquet file or a directory of files."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(child(data_dir, f"{name}.parquet"))


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read external Parquet files with an explicit schema.

    Spark would silently fill missing columns with nulls, so the files' columns are validated first.
    """
    select_columns(lowercase_columns(spark.read.parquet(path)), schema.names)
    return spark.read.schema(schema).parquet(path)


def get_landing_path(data_dir: str, name: str) -> str:
    """Return the landing path for reading an input table as a stream.

    Streaming sources accept a directory or glob but not a single file, so the path is a glob.
    """
    return child(data_dir, f"{{{name}.parquet}}")
