"""Alert watchlists on each symbol's first large move of the day from its previous close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    lead,
    lit,
    struct,
    when,
)

from barlake.analytics.watchlists import list_members
from barlake.functions.numbers import is_positive
from barlake.operators.history import symbol_date_window
from barlake.operators.joins import skew_join
from barlake.operators.trades import get_first_trades
from barlake.schemas import PRICE_ALERTS, TICKS
from barlake.storage.keyed import KeyedTable
from barlake.storage.scratch import new_scratch_path, materialize, scratch_scope
from barlake.streaming.landing import (
    TriggerConfig,
    read_landing_stream,
    await_streams,
    start_merge_stream,
)

MOVE_THRESHOLD = 0.05

_MOVE_KEY = ("ticker", "date", "direction")

# Each watchlist member produces at most two alerts per date in a batch.
_MEMBERS_PER_TASK = 20_000


def stream_price_alerts(
    spark: SparkSession,
    landing: str,
    watchlists: DataFrame,
    history: DataFrame,
    actions: DataFrame,
    target: str,
    checkpoint: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    threshold: float = MOVE_THRESHOLD,
) -> DataFrame:
    """Maintain and return a table with one alert per watchlist, ticker, day and direction.

    An alert records the earliest trade more than `threshold` (a fraction) above or below the last
    unadjusted close before its date. Trades with no previous close, or with a split since that
    close, raise no alert. The earliest trade is computed as a minimum, so late-arriving trades
    correct the alert, and duplicate trades or replayed batches have no effect. The table is the
    only state, and each batch reads only the affected date partitions.

    Watchlists, closes and splits are snapshotted at startup; restart the stream to refresh them.
    """
    table = _alert_table(target)
    with scratch_scope():
        closes = materialize(
            _build_previous_close_intervals(history, actions),
            new_scratch_path(spark, "closes"),
        )
        members = materialize(
            list_members(watchlists).drop("slot"), new_scratch_path(spark, "members")
        )

        def merge_batch(trades: DataFrame) -> None:
            with scratch_scope():
                breaches = materialize(
                    _find_first_breaches(trades, closes, threshold),
                    new_scratch_path(spark, "moves"),
                )
                alerts = skew_join(
                    members,
                    breaches,
                    "ticker",
                    spread_by=["list_id"],
                    rows_per_task=_MEMBERS_PER_TASK,
                )
                table.merge(alerts, _merge_earliest)

        trade_stream = read_landing_stream(
            spark, landing, TICKS, trigger_config
        ).filter(is_positive("price"))
        trade_date = col("traded_at").cast("date").alias("date")
        trade_stream = trade_stream.select(
            "ticker", trade_date, "traded_at", "trade_id", "price"
        )
        await_streams(
            start_merge_stream(trade_stream, merge_batch, checkpoint, trigger_config)
        )
    return read_price_alerts(spark, target)


def read_price_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `stream_price_alerts`."""
    return _alert_table(target).read(spark)


def _alert_table(path: str) -> KeyedTable:
    return KeyedTable(path, PRICE_ALERTS, "date")


def _build_previous_close_intervals(
    history: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each `previous_close` with its validity interval, `first_day` through `last_day`.

    The interval ends on the next close date or the day before the next split, whichever is earlier.
    """
    closes = history.filter(is_positive("close")).select("ticker", "date", "close")
    splits = actions.filter(col("kind") == "split").select(
        "ticker", col("ex_date").alias("date"), lit(1).alias("split")
    )
    daily_events = (
        closes.unionByName(splits, allowMissingColumns=True)
        .groupBy("ticker", "date")
        .agg(F.max("close").alias("close"), F.max("split").alias("split"))
    )
    interval_end = lead(date_sub("date", coalesce("split", lit(0)))).over(
        symbol_date_window()
    )
    intervals = daily_events.select(
        "ticker",
        col("close").alias("previous_close"),
        date_add("date", 1).alias("first_day"),
        coalesce(interval_end, lit(date.max)).alias("last_day"),
    )
    return intervals.filter(col("previous_close").isNotNull())


def _find_first_breaches(
    trades: DataFrame, closes: DataFrame, threshold: float
) -> DataFrame:
    """Return the batch's earliest trade that breaches the threshold per ticker, day and direction.

    Closes are looked up once per ticker and day. Only that small result is joined to the trades.
    """
    ticker_dates = trades.select("ticker", "date").distinct()
    ticker_dates = materialize(
        ticker_dates, new_scratch_path(trades.sparkSession, "traded-days")
    )
    min_date, max_date = ticker_dates.agg(F.min("date"), F.max("date")).first()
    closes_in_range = closes.filter(
        (col("last_day") >= min_date) & (col("first_day") <= max_date)
    )
    is_in_interval = col("date").between(col("first_day"), col("last_day"))
    previous_closes = (
        ticker_dates.join(closes_in_range, "ticker")
        .filter(is_in_interval)
        .drop("first_day", "last_day")
    )
    previous_closes = materialize(
        previous_closes, new_scratch_path(trades.sparkSession, "limits")
    )

    price = col("price")
    close = col("previous_close")
    direction = when(price > (1 + threshold) * close, "up").when(
        price < (1 - threshold) * close, "down"
    )
    joined_df = skew_join(
        trades, previous_closes, ["ticker", "date"], spread_by=["trade_id"]
    )
    breaches = joined_df.withColumn("direction", direction).filter(
        col("direction").isNotNull()
    )
    return get_first_trades(breaches, *_MOVE_KEY)


def _merge_earliest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    alerts = stored.unionByName(changes)
    key_cols = ("list_id", *_MOVE_KEY)
    trade = struct("traded_at", "trade_id", "price", "previous_close")
    return (
        alerts.groupBy(*key_cols)
        .agg(F.min(trade).alias("trade"))
        .select(*key_cols, "trade.*")
    )
