"""Compute price adjustments from split and dividend notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    lag,
    last,
    lit,
    log,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from barlake.functions.numbers import is_positive
from barlake.operators.conform import union_all
from barlake.operators.history import (
    preceding_rows_window,
    symbol_date_window,
    filter_symbols,
    cumulative_window,
)
from barlake.operators.joins import skew_join
from barlake.operators.versions import newest_bars
from barlake.schemas import BAR_KEY, OHLCV_COLUMNS, LOADED_BARS, PRICE_COLUMNS


def get_latest_notices(actions: DataFrame, kind: str, value_col: str) -> DataFrame:
    """Return the latest `kind` notice per ticker and ex-`date`, which supersedes earlier ones."""
    return (
        actions.filter(col("kind") == kind)
        .groupBy("ticker", col("ex_date").alias("date"))
        .agg(
            F.max("action_id").alias("action_id"),
            max_by(value_col, "action_id").alias(value_col),
        )
    )


def valid_splits(actions: DataFrame) -> DataFrame:
    """Return each split's latest `ratio`, dropping splits where it is not positive and finite."""
    return (
        get_latest_notices(actions, "split", "ratio")
        .filter(is_positive("ratio"))
        .drop("action_id")
    )


def action_timeline(
    history: DataFrame, actions: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Combine bars, splits and dividends into one row per symbol and day that has any of them.

    `is_bar` flags days with a bar. Splits populate `ratio`; dividends populate `action_id`,
    `amount` and `factor`. `prior_date` and `prior_close` come from the latest earlier bar with a
    valid close. Using a union instead of a date range join ensures that each action matches at
    most one bar.
    """
    bars = history.withColumn("is_bar", lit(True))
    events = union_all(
        [bars, valid_splits(actions), get_latest_notices(actions, "dividend", "amount")]
    )
    value_cols = (*OHLCV_COLUMNS, "adj_close", "is_bar", "ratio", "action_id", "amount")
    daily_events = events.groupBy(*BAR_KEY).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
    daily_events = filter_symbols(daily_events, only)

    def prior_bar_value(column: str) -> Column:
        valid_value = when(is_positive("close"), col(column))
        return last(valid_value, ignorenulls=True).over(preceding_rows_window())

    amount = col("amount")
    close = col("prior_close")
    timeline = daily_events.withColumns(
        {"prior_date": prior_bar_value("date"), "prior_close": prior_bar_value("close")}
    )
    return timeline.withColumn(
        "factor", when((amount > 0) & (amount < close), 1 - amount / close)
    )


def dividend_factors(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Return each dividend's last close before the ex-date and the `factor` for earlier prices.

    The factor is null unless the amount is positive and less than that close.
    """
    dividends = actions.filter(col("kind") == "dividend")
    timeline = action_timeline(history, dividends, only=dividends)
    return timeline.filter(col("action_id").isNotNull()).select(
        "ticker",
        col("date").alias("ex_date"),
        "action_id",
        "amount",
        "prior_date",
        "prior_close",
        "factor",
    )


def adjustment_mismatches(
    history: DataFrame, actions: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return bars where the provider's adjustment does not match the corporate action notices.

    The provider's adjustment is `adj_close / close`. Between consecutive bars it should change by
    `expected_step`, the combined effect of the intervening splits and dividends. Where
    `provider_step` differs by more than the relative tolerance, `finding` is `not_applied` (the
    provider ignored an action), `unannounced` (no action explains the step) or `wrong_size`.
    """
    timeline = with_expected_adjustment(action_timeline(history, actions))
    bars = timeline.filter(is_positive("close") & is_positive("adj_close"))
    adjustment = col("adj_close") / col("close")
    steps = bars.select(
        *BAR_KEY,
        lag("date").over(symbol_date_window()).alias("previous_date"),
        try_divide(adjustment, lag(adjustment).over(symbol_date_window())).alias(
            "provider_step"
        ),
        exp(col("explained") - lag("explained").over(symbol_date_window())).alias(
            "expected_step"
        ),
    )

    def within_tolerance(value: Column, reference: Column | int) -> Column:
        return F.abs(value - reference) <= tolerance * reference

    actual = col("provider_step")
    expected = col("expected_step")
    finding = (
        when(within_tolerance(expected, 1), "unannounced")
        .when(within_tolerance(actual, 1), "not_applied")
        .otherwise("wrong_size")
    )
    return steps.filter(~within_tolerance(actual, expected)).withColumn(
        "finding", finding
    )


def with_expected_adjustment(timeline: DataFrame) -> DataFrame:
    """Add `explained`, the cumulative log adjustment implied by all actions to date."""
    log_step = log(coalesce("ratio", lit(1.0)) / coalesce("factor", lit(1.0)))
    return timeline.withColumn("explained", F.sum(log_step).over(cumulative_window()))


def repair_stale_splits(
    landed: DataFrame, runs: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each bar's latest version, with prices adjusted for splits since it was fetched.

    Splits after the latest run are ignored because no load reflects them yet. Each symbol's splits
    are collected into one array for the join, with at most one entry per calendar day.
    """
    latest_run_date = runs.agg(F.max("as_of")).scalar()
    splits = (
        valid_splits(actions)
        .filter(col("date") <= latest_run_date)
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("date", "ratio"))).alias("splits"))
    )
    run_dates = runs.select("load_id", "as_of")
    bars = skew_join(
        newest_bars(landed), run_dates, "load_id", "left", spread_by=BAR_KEY
    )
    bars = skew_join(bars, splits, "ticker", "left", spread_by=["date"])
    unapplied_splits = F.filter("splits", lambda split: split["date"] > col("as_of"))
    total_ratio = aggregate(
        unapplied_splits, lit(1.0), lambda acc, split: acc * split["ratio"]
    )
    bars_with_factor = bars.withColumn("factor", coalesce(total_ratio, lit(1.0)))
    repaired = bars_with_factor.withColumns(
        {price: try_divide(price, "factor") for price in PRICE_COLUMNS}
    )
    return repaired.select(*LOADED_BARS.names, "factor")
