"""Helpers for building small test datasets."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.schemas import HISTORY, PRICE_COLUMNS
from barlake.sources.replies import UNADJUSTED_LABELS

FIRST_DAY = date(2024, 1, 1)

Series = Mapping[str, Sequence[float | None]]


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows keyed by column name. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def bar(ticker: str, day: str | date, close: float | None = 10.0, **overrides) -> dict:
    """Build a bar with every price set to `close`. If it is None, prices and volume are null."""
    values = {
        **dict.fromkeys(PRICE_COLUMNS, close),
        "volume": None if close is None else 100,
    }
    return {"date": day, "ticker": ticker, **values, **overrides}


def make_history_rows(series: Series) -> list[dict]:
    """Build one bar per calendar day from each ticker's adjusted closes, skipping None values."""
    return [
        bar(
            ticker,
            FIRST_DAY + timedelta(day_offset),
            float(price),
            adj_close=float(price),
        )
        for ticker, prices in series.items()
        for day_offset, price in enumerate(prices)
        if price is not None
    ]


def history(spark: SparkSession, series: Series) -> DataFrame:
    return table(spark, HISTORY, make_history_rows(series))


def make_reply(
    reply_id: int, ticker: str, closes: Mapping[str, float], **changes
) -> dict:
    """Build a valid provider reply with each adjusted close set to half the close."""
    scale_factors = {"Adj Close": 0.5}
    return {
        "reply_id": reply_id,
        "ticker": ticker,
        "as_of": date(2024, 5, 31),
        "fetched_at": datetime(2024, 5, 31, 9),
        "dates": [datetime.fromisoformat(day) for day in closes],
        "quotes": [
            {
                "label": label,
                "series": [
                    close * scale_factors.get(label, 1) for close in closes.values()
                ],
            }
            for label in UNADJUSTED_LABELS
        ],
        **changes,
    }


def read_data_files(table_path: str) -> dict[str, bytes]:
    """Return the contents of a partitioned table's Parquet files, keyed by relative path."""
    files = Path(table_path).glob("[!_.]*=*/**/*.parquet")
    return {str(file.relative_to(table_path)): file.read_bytes() for file in files}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
