"""Data quality checks on price history: invalid values, one-day spikes and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from barlake.functions.numbers import finite, is_finite
from barlake.operators.history import (
    symbol_date_window,
    explode_calendar_days,
    get_trading_days,
    get_valid_prices,
)
from barlake.schemas import HISTORY
from barlake.storage.scratch import materialize

_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")


def rule_violation_flags() -> dict[str, Column]:
    """Return a non-null violation flag per validation rule, treating non-finite values as null."""
    open_price, high, low, close, adj_close = map(finite, _PRICE_COLUMNS)
    prices = [open_price, high, low, close, adj_close]
    volume = col("volume")
    violations = {
        "missing_value": greatest(*(value.isNull() for value in [*prices, volume])),
        "not_positive": least(*prices) <= 0,
        "bad_range": (high < greatest(open_price, low, close))
        | (low > least(open_price, close)),
        "negative_volume": volume < 0,
    }
    return {rule: coalesce(flag, lit(False)) for rule, flag in violations.items()}


def split_valid_bars(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated bars into valid rows (unchanged) and invalid rows with violation flags."""
    bars = history.select(*HISTORY.names)
    flags = rule_violation_flags()
    is_invalid = greatest(*flags.values())
    return bars.filter(~is_invalid).distinct(), bars.filter(
        is_invalid
    ).distinct().withColumns(flags)


def validate_bars(
    history: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write deduplicated bars to new clean and quarantine directories; return quarantined rows."""
    valid_bars, invalid_bars = split_valid_bars(history)
    quarantined = materialize(invalid_bars, quarantine_path)
    valid_bars.write.parquet(clean_path)
    return quarantined


def price_spikes(history: DataFrame, spike_factor: float = 5.0) -> DataFrame:
    """Find bars whose adjusted close is above or below both neighbours by over `spike_factor`x."""
    bars = get_valid_prices(history).withColumns(
        {
            "previous_price": lag("price").over(symbol_date_window()),
            "next_price": lead("price").over(symbol_date_window()),
        }
    )
    price = col("price")
    previous_price = col("previous_price")
    next_price = col("next_price")
    is_spike_up = (price > spike_factor * previous_price) & (
        price > spike_factor * next_price
    )
    is_spike_down = (previous_price > spike_factor * price) & (
        next_price > spike_factor * price
    )
    direction = when(is_spike_up, "up").when(is_spike_down, "down")
    return bars.withColumn("direction", direction).filter(col("direction").isNotNull())


def missing_bar_ranges(history: DataFrame) -> DataFrame:
    """Return each symbol's ranges of missing trading days between dates with a finite close."""
    bar_dates = history.filter(is_finite("close")).select("ticker", "date").distinct()
    gaps = bar_dates.withColumn("next_date", lead("date").over(symbol_date_window()))
    gap_start = date_add("date", 1)
    gap_end = date_sub("next_date", 1)
    missing_days = explode_calendar_days(
        gaps, gap_start, gap_end, get_trading_days(history)
    )
    missing_ranges = missing_days.groupBy("ticker", "date").agg(
        F.min("day").alias("first_missing"),
        F.max("day").alias("last_missing"),
        count("*").alias("days"),
    )
    return missing_ranges.drop("date")
