"""Build small DataFrames from rows defined in code or configuration."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def rows_to_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: Sequence[str] | StructType | str,
) -> DataFrame:
    """Create a DataFrame from tuples, inferring types if `schema` only lists column names."""
    rows = [tuple(row) for row in rows]
    if isinstance(schema, (StructType, str)):
        return spark.createDataFrame(rows, schema)
    if invalid_rows := [row for row in rows if len(row) != len(schema)]:
        raise ValueError(
            f"expected {len(schema)} values in each row, but found {invalid_rows[0]}"
        )
    return spark.createDataFrame(rows, list(schema))
