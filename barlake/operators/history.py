"""Per-symbol time series operations on price history.

Rows are always deduplicated first, with map-side partial aggregation, leaving at most one row per
symbol and calendar day. Per-symbol windows are therefore bounded by the number of days, regardless
of the symbol's input row count. The same bound applies to any table with one row per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, explode, lag, log

from barlake.functions.days import date_range
from barlake.functions.numbers import is_positive


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a per-symbol window over all rows up to and including the current row."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_rows_window() -> WindowSpec:
    """Return a per-symbol window over all rows before the current row."""
    return symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)


def get_valid_prices(history: DataFrame) -> DataFrame:
    """Return the finite, positive adjusted closes as `price`, per ticker and date."""
    valid_bars = history.filter(is_positive("adj_close"))
    return valid_bars.select(
        "ticker", "date", col("adj_close").alias("price")
    ).distinct()


def filter_symbols(daily_df: DataFrame, symbols: DataFrame | None) -> DataFrame:
    """Filter to the tickers in `symbols`, if provided. Call this right after deduplication.

    For a small symbol set, Spark pushes the filter down to the scan. Otherwise the join shares the
    next window's shuffle, so unlike `filter_by_keys` it needs no size check or salting.
    """
    if symbols is None:
        return daily_df
    return daily_df.join(symbols.select("ticker").distinct(), "ticker", "left_semi")


def compute_price_growth(
    history: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return valid prices with their `growth` ratio since `previous_date`, regardless of gaps."""
    return filter_symbols(get_valid_prices(history), only).withColumns(
        {
            "previous_date": lag("date").over(symbol_date_window()),
            "growth": col("price") / lag("price").over(symbol_date_window()),
        }
    )


def compute_log_returns(history: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Compute `log_return` per ticker and date, omitting each symbol's first valid bar."""
    returns = compute_price_growth(history, only).withColumn(
        "log_return", log("growth")
    )
    return returns.filter(col("log_return").isNotNull()).select(
        "ticker", "date", "log_return"
    )


def get_trading_days(history: DataFrame) -> DataFrame:
    """Return each distinct `day` on which any symbol has a row, valid or not."""
    return history.select(col("date").alias("day")).distinct()


def explode_calendar_days(
    df: DataFrame, start_date: Column, end_date: Column, calendar: DataFrame
) -> DataFrame:
    """Explode each row into one per `day` in `calendar` from `start_date` through `end_date`."""
    exploded = df.withColumn("day", explode(date_range(start_date, end_date)))
    return exploded.join(broadcast(calendar), "day", "left_semi")
