"""Suggest corrections for the unmatched watchlist entries that the price job skips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    countDistinct,
    explode,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from barlake.functions.names import ascii_lower
from barlake.operators.joins import skew_join

# Code point offset from printable ASCII characters to their full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0
_ASCII = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(chr(ord(character) + _FULL_WIDTH_OFFSET) for character in _ASCII)

# Match ASCII or full-width commas, and leading or trailing Unicode whitespace.
_COMMA_PATTERN = "[,\uff0c]"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def watchlist_corrections(watchlists: DataFrame, history: DataFrame) -> DataFrame:
    """Suggest tickers for each unmatched watchlist entry and count the `lists` that contain it.

    Users paste whole lists, so entries are split on ASCII and full-width commas into one row per
    distinct `part`.

    The `suggestion` is the known ticker that exactly matches the trimmed part, falling back to a
    case- and width-insensitive match. It is null if there is no match or the match is ambiguous.
    Matching uses equi-joins to avoid comparing each part with every ticker.
    """
    known_tickers = history.select("ticker").distinct()
    unmatched = (
        watchlists.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(countDistinct("list_id").alias("lists"))
        .join(known_tickers, "ticker", "left_anti")
        .withColumnRenamed("ticker", "entry")
    )
    tokens = transform(
        split("entry", _COMMA_PATTERN), lambda p: regexp_replace(p, _TRIM_PATTERN, "")
    )
    parts = unmatched.select(
        "entry", "lists", explode(array_distinct(tokens)).alias("part")
    )

    exact_lookup = known_tickers.select(
        col("ticker").alias("part"), col("ticker").alias("exact")
    )
    normalized_lookup = known_tickers.groupBy(
        _normalize_width_and_case(col("ticker")).alias("key")
    ).agg(when(count("*") == 1, F.min("ticker")).alias("similar"))
    matched = skew_join(parts, exact_lookup, "part", "left", spread_by=["entry"])
    with_join_key = matched.withColumn("key", _normalize_width_and_case(col("part")))
    return skew_join(
        with_join_key, normalized_lookup, "key", "left", spread_by=["entry"]
    ).select("entry", "lists", "part", coalesce("exact", "similar").alias("suggestion"))


def _normalize_width_and_case(text: Column) -> Column:
    return ascii_lower(translate(text, f"{_FULL_WIDTH}\u3000", f"{_ASCII} "))
