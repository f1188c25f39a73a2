"""Expressions for numbers that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when

_BIGINT_SPAN = float(2**63)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. Spark sorts NaN above infinity."""
    value = _to_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Return whether the value is positive and finite, or null for null."""
    value = _to_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), _to_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return when(~isnan(value), _to_column(value))


def whole_number(value: Column | str) -> Column:
    """Cast a double to bigint, truncating toward zero. Return null for NaN or on overflow."""
    value = _to_column(value)
    return when((value >= -_BIGINT_SPAN) & (value < _BIGINT_SPAN), value.cast("bigint"))
