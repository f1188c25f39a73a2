"""Helpers for externally supplied names: symbols, labels and column headers."""

import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, translate


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str, *fields: str) -> Column:
    """Return the column with this literal name, or one of its nested fields."""
    return col(".".join(map(quoted, (name, *fields))))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_name_collisions(names: Iterable[str]) -> list[str]:
    """Return the case-insensitive duplicates in `names`, lowercased."""
    return [name for name, count in Counter(map(str.lower, names)).items() if count > 1]
