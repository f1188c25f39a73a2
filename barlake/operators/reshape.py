"""Convert between wide format (a column per symbol) and long format (a row per symbol).

A wide schema grows with the number of symbols, so it suits import and export of short watchlists.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import DataType, NullType, NumericType, StructField, StructType

from barlake.functions.names import find_name_collisions, named
from barlake.functions.numbers import nan_to_null
from barlake.operators.conform import (
    SchemaError,
    conform_value,
    lowercase_columns,
    select_columns,
)
from barlake.operators.filters import deduplicate_symbols, filter_by_watchlist
from barlake.schemas import BARS, OHLCV_COLUMNS, PRICE_COLUMNS


class Rejection(NamedTuple):
    ticker: str
    reason: str


def isolate_bad_columns(
    wide_df: DataFrame, symbols: Sequence[str]
) -> tuple[list[str], list[Rejection]]:
    """Split a watchlist into valid and rejected symbols based on a wide DataFrame's schema.

    Each symbol's bars must be in a struct column named after it (case-insensitive). Symbols with
    no column appear in neither list. Only the schema is inspected.
    """
    column_types = {
        field.name: field.dataType for field in lowercase_columns(wide_df).schema
    }
    valid_symbols, rejects = [], []
    for symbol in deduplicate_symbols(symbols):
        if symbol.lower() not in column_types:
            continue
        if error := _get_schema_error(column_types[symbol.lower()]):
            rejects.append(Rejection(symbol, error))
        else:
            valid_symbols.append(symbol)
    return valid_symbols, rejects


def wide_to_long(wide_df: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Unpivot to one bar per input row and valid symbol, without a shuffle.

    Gaps are kept as empty bars. Fields are matched by name and extra fields are dropped. Tickers
    use the spelling in `symbols`.
    """
    valid_symbols, _ = isolate_bad_columns(wide_df, symbols)
    wide_df = select_columns(
        lowercase_columns(wide_df),
        ["date", *dict.fromkeys(map(str.lower, valid_symbols))],
    )
    if not valid_symbols:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in BARS[1:]
        ]
        return wide_df.select("date", *null_columns).limit(0)
    bar_structs = [
        _build_bar_struct(symbol, wide_df.schema[symbol.lower()])
        for symbol in valid_symbols
    ]
    long_df = wide_df.select("date", inline(array(*bar_structs)))
    return long_df.withColumns({price: nan_to_null(price) for price in PRICE_COLUMNS})


def align_symbols(
    bars: DataFrame, symbols: Sequence[str], *, nested: bool = False
) -> DataFrame:
    """Pivot symbols to wide format over the union of their dates, with nulls for missing bars.

    Columns are named `<symbol>_<field>` in lowercase. With `nested`, each symbol is a single struct
    column instead, as `wide_to_long` expects. Rows with the same ticker and date must be exact
    duplicates. A single aggregation avoids an outer join per symbol.
    """
    symbols = deduplicate_symbols(symbols)
    if collisions := find_name_collisions(symbols):
        raise SchemaError(f"symbols clash once lower-cased: {', '.join(collisions)}")
    if not symbols:
        return bars.select("date").limit(0)

    values = {
        name: conform_value(name, col(name), bars.schema[name].dataType)
        for name in OHLCV_COLUMNS
    }
    columns = []
    for symbol in symbols:
        matches_symbol = col("ticker") == symbol
        agg_exprs = {
            name: F.max(when(matches_symbol, value)) for name, value in values.items()
        }
        if nested:
            bar = struct(*(expr.alias(name) for name, expr in agg_exprs.items()))
            columns.append(bar.alias(symbol.lower()))
        else:
            columns += [
                expr.alias(f"{symbol.lower()}_{name}")
                for name, expr in agg_exprs.items()
            ]
    return filter_by_watchlist(bars, symbols).groupBy("date").agg(*columns)


def _get_schema_error(data_type: DataType) -> str | None:
    if not isinstance(data_type, StructType):
        return "not a group of fields"
    for name in OHLCV_COLUMNS:
        matches = [field for field in data_type if field.name.lower() == name]
        if not matches:
            return f"missing field {name}"
        if len(matches) > 1:
            return f"repeated field {name}"
        if not isinstance(matches[0].dataType, (NumericType, NullType)):
            return f"field {name} is not a number"
    return None


def _build_bar_struct(symbol: str, column: StructField) -> Column:
    fields_by_name = {field.name.lower(): field for field in column.dataType}
    values = {
        name: named(column.name, fields_by_name[name].name) for name in OHLCV_COLUMNS
    }
    return struct(
        lit(symbol).alias("ticker"),
        *(values[price].cast("double").alias(price) for price in PRICE_COLUMNS),
        conform_value(
            "volume", values["volume"], fields_by_name["volume"].dataType
        ).alias("volume"),
    )
