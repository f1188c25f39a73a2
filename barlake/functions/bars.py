"""Expressions over a bar's OHLCV columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, struct

from barlake.schemas import OHLCV_COLUMNS


def bar_values() -> Column:
    """Return the OHLCV columns as a struct. In comparisons, null equals null and NaN equals NaN."""
    return struct(*OHLCV_COLUMNS)


def is_empty_bar() -> Column:
    """Return true if all OHLCV columns are null. NaN is not treated as null."""
    return coalesce(*OHLCV_COLUMNS).isNull()
