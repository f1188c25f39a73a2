"""Back-adjust prices to remove discontinuities caused by splits and dividends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from barlake.functions.numbers import finite
from barlake.schemas import BAR_COLUMNS


def adjust_prices(bars: DataFrame, adj_close_col: str = "adj_close") -> DataFrame:
    """Scale open, high and low by adjusted close / close, and set close to the adjusted close.

    Non-finite inputs are treated as null, and a zero close makes the three scaled prices null.
    Volume is never adjusted. The adjusted close column is dropped; all other columns are kept.
    """
    ratio = try_divide(finite(adj_close_col), finite("close"))
    scaled_prices = {price: finite(price) * ratio for price in ("open", "high", "low")}
    return bars.withColumns({**scaled_prices, "close": finite(adj_close_col)}).drop(
        adj_close_col
    )


def adjust_history(history: DataFrame) -> DataFrame:
    """Adjust and deduplicate a history download, returning one bar per ticker and date."""
    return adjust_prices(history).select(*BAR_COLUMNS).distinct()
