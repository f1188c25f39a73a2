"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "storage",
    "streaming",
    "audit",
    "corporate",
    "analytics",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in each package's `queries` module, keyed by name.

    Each takes a SparkSession and a data directory.
    """
    modules = [
        import_module(f"barlake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
