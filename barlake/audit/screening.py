"""Screen the trade feed before bars are built from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from barlake.functions.numbers import is_positive
from barlake.operators.conform import union_all
from barlake.operators.profiles import ROWS_PER_TASK
from barlake.operators.windows import add_window_aggregates
from barlake.schemas import TICKS
from barlake.storage.scratch import cached, materialize, scratch_scope

NEIGHBOURS = 10
MIN_NEIGHBOURHOOD = 5

# Lower and upper outlier thresholds, as multiples of a trade's reference price.
PRICE_BAND = (0.9, 1.1)


def screened_trades(
    ticks: DataFrame,
    band: tuple[float, float] = PRICE_BAND,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate trades and add a `reference_price` and a rejection `reason` (null if valid).

    The reference is the lower median price over the trade itself and up to ten trades on each side
    for the same symbol and day, so it is robust to a few outliers. Trades without a positive,
    finite price are excluded from the window, and the reference is null if the window has fewer
    than five. The reason is the first of `bad_price`, `bad_shares` and `outlier` that applies.
    """
    price = col("price")
    reference_price = col("reference_price")
    prices = col("prices")
    has_valid_price = is_positive(price).eqNullSafe(True)
    trades = ticks.select(*TICKS.names)
    windowed = add_window_aggregates(
        trades.filter(is_positive(price)).withColumn(
            "day", col("traded_at").cast("date")
        ),
        keys=["ticker", "day"],
        order=["traded_at", "trade_id"],
        reach=NEIGHBOURS,
        aggregates={"prices": collect_list(price)},
        rows_per_task=rows_per_task,
        distinct=True,
    )
    median = get(sort_array(prices), shiftright(size(prices) - 1, 1))
    has_min_samples = size(prices) >= MIN_NEIGHBOURHOOD
    priced = windowed.select(
        *TICKS.names, when(has_min_samples, median).alias("reference_price")
    )
    reason = (
        when(~has_valid_price, "bad_price")
        .when(coalesce("shares", lit(0)) <= 0, "bad_shares")
        .when(
            (price < band[0] * reference_price) | (price > band[1] * reference_price),
            "outlier",
        )
    )
    return union_all([priced, trades.filter(~has_valid_price).distinct()]).withColumn(
        "reason", reason
    )


def screen_trades(ticks: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write deduplicated trades to new clean and quarantine directories; return rejected rows."""
    with scratch_scope(), cached(screened_trades(ticks)) as screened:
        is_rejected = col("reason").isNotNull()
        quarantined = materialize(screened.filter(is_rejected), quarantine_path)
        screened.filter(~is_rejected).select(*TICKS.names).write.parquet(clean_path)
    return quarantined
