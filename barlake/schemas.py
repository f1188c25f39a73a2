"""Schemas for job inputs and outputs.

A *bar* is one symbol's prices and volume for one day. The lake stores the date as an ISO string and
puts close before open, because downstream SQL consumers expect that schema.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_COLUMNS = ("close", "open", "high", "low")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "date")
BAR_COLUMNS = ("date", "ticker", *OHLCV_COLUMNS)

# Extra column in files containing bars originally stored under a different ticker.
ORIGINAL_TICKER = "original_ticker"

_STRING = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OHLCV_TYPES = {**dict.fromkeys(PRICE_COLUMNS, _DOUBLE), "volume": _LONG}
_BAR_TYPES = {"date": _STRING, "ticker": _STRING, **_OHLCV_TYPES}
_RESPONSE_TYPES = {
    "error": _STRING,
    "dates": ArrayType(_TIMESTAMP_NTZ),
    "quotes": ArrayType(_build_schema(label=_STRING, series=ArrayType(_DOUBLE))),
}

# Output schemas.
BARS = _build_schema(**_BAR_TYPES)
REMAPPED_BARS = _build_schema(**_BAR_TYPES, original_ticker=_STRING)
LOADED_BARS = _build_schema(**_BAR_TYPES, load_id=_LONG)
MERGED_BARS = _build_schema(
    **_BAR_TYPES, load_id=_LONG, first_load_id=_LONG, last_load_id=_LONG
)
REPLY_BARS = _build_schema(**_BAR_TYPES, reply_id=_LONG, position=IntegerType())
REPLY_ERRORS = _build_schema(
    reply_id=_LONG, ticker=_STRING, as_of=_DATE, reason=_STRING, field=_STRING
)
INTRADAY_BARS = _build_schema(
    ticker=_STRING, bar_start=_TIMESTAMP_NTZ, **_OHLCV_TYPES, trades=_LONG
)
TRADES = _build_schema(
    trade_id=_LONG,
    ticker=_STRING,
    traded_at=_TIMESTAMP_NTZ,
    price=_DOUBLE,
    shares=_LONG,
)
LAST_TRADES = _build_schema(
    ticker=_STRING,
    trade_id=_LONG,
    traded_at=_TIMESTAMP_NTZ,
    price=_DOUBLE,
    shares=_LONG,
    day_high=_DOUBLE,
    day_low=_DOUBLE,
)
PRICE_ALERTS = _build_schema(
    list_id=_LONG,
    ticker=_STRING,
    date=_DATE,
    direction=_STRING,
    trade_id=_LONG,
    traded_at=_TIMESTAMP_NTZ,
    price=_DOUBLE,
    previous_close=_DOUBLE,
)

# Input schemas.
RESPONSES = _build_schema(ticker=_STRING, **_RESPONSE_TYPES)
REPLIES = _build_schema(
    reply_id=_LONG,
    ticker=_STRING,
    as_of=_DATE,
    fetched_at=_TIMESTAMP_NTZ,
    **_RESPONSE_TYPES,
)
TICKS = StructType([*TRADES, *_build_schema(venue=_STRING, received_at=_TIMESTAMP_NTZ)])
HISTORY = _build_schema(
    ticker=_STRING,
    date=_DATE,
    **dict.fromkeys(("open", "high", "low", "close", "adj_close"), _DOUBLE),
    volume=_LONG,
)
LANDED_BARS = _build_schema(load_id=_LONG, **_BAR_TYPES, landed_at=_TIMESTAMP_NTZ)
LOAD_RUNS = _build_schema(
    load_id=_LONG, as_of=_DATE, started_at=_TIMESTAMP_NTZ, run_kind=_STRING
)
SYMBOLS = _build_schema(ticker=_STRING)
WATCHLISTS = _build_schema(list_id=_LONG, slot=IntegerType(), ticker=_STRING)
CORPORATE_ACTIONS = _build_schema(
    action_id=_LONG,
    ticker=_STRING,
    ex_date=_DATE,
    kind=_STRING,
    ratio=_DOUBLE,
    amount=_DOUBLE,
)
SYMBOL_CHANGES = _build_schema(
    change_id=_LONG, old_ticker=_STRING, new_ticker=_STRING, changed_on=_DATE
)
STAFF = _build_schema(name=_STRING, team=_STRING, salary=_LONG)

VALIDATED_REPLIES = StructType(
    [*REPLIES, REPLY_ERRORS["reason"], REPLY_ERRORS["field"]]
)
