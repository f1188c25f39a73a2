"""Conform DataFrames from any source to the lake schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, IntegralType

from barlake.functions.days import iso_day
from barlake.functions.names import find_name_collisions, named
from barlake.functions.numbers import nan_to_null, whole_number
from barlake.schemas import BAR_COLUMNS, OHLCV_COLUMNS


class SchemaError(ValueError):
    """Raised when a DataFrame cannot be loaded because its schema is invalid."""


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `SchemaError` if any would collide."""
    if collisions := find_name_collisions(df.columns):
        raise SchemaError(
            f"column names clash once lower-cased: {', '.join(collisions)}"
        )
    return df.toDF(*(name.lower() for name in df.columns))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, raising `SchemaError` if any are missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df.select(*map(named, columns))


def tag_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Add a constant `ticker` column to a single-symbol DataFrame."""
    return df.withColumn("ticker", lit(symbol))


def date_to_string(df: DataFrame, column: str = "date") -> DataFrame:
    """Format a date or timestamp column as a YYYY-MM-DD string."""
    return df.withColumn(column, iso_day(named(column)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_value(field: str, value: Column, data_type: DataType) -> Column:
    """Cast an OHLCV value to its storage type, converting NaN (missing data) to null."""
    if field != "volume":
        return nan_to_null(value.cast("double"))
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    return whole_number(value.cast("double"))


def conform_bars(df: DataFrame) -> DataFrame:
    """Conform long-format bars to the lake's column names, order and types, dropping extras."""
    bars = date_to_string(select_columns(lowercase_columns(df), BAR_COLUMNS))
    return bars.withColumns(
        {
            field: conform_value(field, col(field), bars.schema[field].dataType)
            for field in OHLCV_COLUMNS
        }
    )
