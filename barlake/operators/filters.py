"""Filter rows by symbol and date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_add, lit

from barlake.operators.joins import filter_by_keys
from barlake.operators.profiles import build_uniform_profile
from barlake.schemas import SYMBOLS

# A short list of symbols, or a DataFrame of any size with a `ticker` column.
Watchlist = Sequence[str] | DataFrame


def filter_by_watchlist(
    df: DataFrame, watchlist: Watchlist, profile: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose ticker exactly matches a watchlist symbol. Unmatched symbols are ignored.

    If the watchlist is too large to broadcast, hot tickers are salted across tasks. Pass a ticker
    `profile`, such as one saved from an earlier load, to skip sampling for hot keys.
    """
    if isinstance(watchlist, DataFrame):
        return filter_by_keys(df, watchlist, "ticker", profile)
    return df.filter(col("ticker").isin(deduplicate_symbols(watchlist)))


def filter_daily_by_watchlist(daily_df: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Apply `filter_by_watchlist` to data with at most one row per symbol and calendar day."""
    return filter_by_watchlist(
        daily_df, watchlist, build_uniform_profile(daily_df, "ticker")
    )


def watchlist_to_df(spark: SparkSession, watchlist: Watchlist) -> DataFrame:
    """Convert a watchlist to a DataFrame if it is not one already."""
    if isinstance(watchlist, DataFrame):
        return watchlist
    return spark.createDataFrame(list(zip(deduplicate_symbols(watchlist))), SYMBOLS)


def deduplicate_symbols(symbols: Sequence[str]) -> list[str]:
    """Return the distinct non-null symbols of a short list, preserving order."""
    if isinstance(symbols, str):
        raise TypeError("expected a list of symbols, not one text")
    return [symbol for symbol in dict.fromkeys(symbols) if symbol is not None]


def trailing_period(
    df: DataFrame, as_of: date | Column, months: int = 1, column: str = "date"
) -> DataFrame:
    """Keep rows dated after `as_of` minus `months` calendar months, up to and including `as_of`.

    Month ends are clamped: one month before 31 March 2024 is 29 February. The column may hold dates,
    timestamps or ISO strings. Only the bounds are cast, which preserves predicate pushdown.
    """
    upper_bound = lit(as_of)
    lower_bound = add_months(upper_bound, -months)
    value = col(column)
    data_type = df.schema[column].dataType
    if data_type.typeName().startswith("timestamp"):
        start, end = (
            date_add(day, 1).cast(data_type) for day in (lower_bound, upper_bound)
        )
        return df.filter((value >= start) & (value < end))
    return df.filter(
        (value > lower_bound.cast(data_type)) & (value <= upper_bound.cast(data_type))
    )
