"""Backtest moving-average crossover rules against a buy-and-hold benchmark."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from barlake.operators.history import symbol_date_window, get_valid_prices

# The (fast, slow) moving-average window lengths, in bars.
Rule = tuple[int, int]

CROSSOVER_RULES = tuple(product((5, 10, 20), (50, 100, 200)))
TRANSACTION_COST = 0.002

# Prevents floating-point error from triggering a signal on a constant price.
_CROSSOVER_MARGIN = 1.000001


def trend_backtest(
    history: DataFrame,
    rules: Sequence[Rule] = CROSSOVER_RULES,
    cost: float = TRANSACTION_COST,
) -> DataFrame:
    """Backtest each rule on each symbol, going long while the fast average is above the slow one.

    `growth` is the final value of one invested unit. A signal is only known at its bar's close, so
    the position opens at the next close and earns the following bar's return. Each of the `entries`
    incurs the proportional transaction `cost`. `hold_growth` is the buy-and-hold benchmark, starting
    at the rule's earliest possible entry. A history too short for one holding period yields no row.

    All rules share one sort of each symbol's bars and are exploded into rows only after aggregation.
    """
    rules = list(dict.fromkeys(map(tuple, rules)))
    if not rules or min(map(min, rules)) < 1:
        raise ValueError("give at least one rule, with averages of at least one bar")
    sma_cols = {
        f"mean_{span}": avg("price").over(symbol_date_window().rowsBetween(1 - span, 0))
        for span in sorted({span for rule in rules for span in rule})
    }
    forward_growth = lead("price", 2).over(symbol_date_window()) / lead("price").over(
        symbol_date_window()
    )
    bars = get_valid_prices(history).withColumns(
        {
            "bar": row_number().over(symbol_date_window()),
            "step": forward_growth,
            **sma_cols,
        }
    )
    position_cols = {
        _rule_column_name("held", rule): _crossover_signal(rule)
        & col("step").isNotNull()
        for rule in rules
    }
    prev_position_cols = {
        _rule_column_name("was_held", rule): lag(
            _rule_column_name("held", rule), 1, False
        ).over(symbol_date_window())
        for rule in rules
    }
    by_ticker = (
        bars.withColumns(position_cols)
        .withColumns(prev_position_cols)
        .groupBy("ticker")
    )
    results = by_ticker.agg(
        array(*(_rule_performance(rule, cost) for rule in rules)).alias("outcomes")
    )
    return results.select("ticker", inline(array_compact("outcomes")))


def _rule_column_name(prefix: str, rule: Rule) -> str:
    return f"{prefix}_{rule[0]}_{rule[1]}"


def _crossover_signal(rule: Rule) -> Column:
    fast_sma, slow_sma = (col(f"mean_{span}") for span in rule)
    return (col("bar") >= max(rule)) & (fast_sma > _CROSSOVER_MARGIN * slow_sma)


def _rule_performance(rule: Rule, cost: float) -> Column:
    in_position = col(_rule_column_name("held", rule))
    entry_count = count_if(in_position & ~col(_rule_column_name("was_held", rule)))
    gross_growth = F.product(when(in_position, col("step")).otherwise(1.0))
    benchmark_entry_price = F.max(when(col("bar") == max(rule) + 1, col("price")))
    metrics = struct(
        lit(rule[0]).alias("fast"),
        lit(rule[1]).alias("slow"),
        count_if(in_position).alias("steps_held"),
        entry_count.alias("entries"),
        (gross_growth * F.pow(lit(1.0 - cost), entry_count)).alias("growth"),
        (max_by("price", "bar") / benchmark_entry_price).alias("hold_growth"),
    )
    return when(F.max("bar") >= max(rule) + 2, metrics)
