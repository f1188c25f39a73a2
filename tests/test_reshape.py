from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlake.operators.conform import SchemaError
from barlake.operators.reshape import (
    Rejection,
    align_symbols,
    isolate_bad_columns,
    wide_to_long,
)
from barlake.schemas import BAR_COLUMNS, HISTORY
from tests.builders import bar, table
from tests.compare import assert_rows

SYMBOLS = ["BRK.B", "^IDX", "EUR=X", "0050", "A`B", "A 'U'", "back\\slash"]
DAYS = [date(2024, 5, day) for day in (1, 2, 3)]

CLOSES = st.dictionaries(
    st.tuples(st.sampled_from(SYMBOLS), st.sampled_from(DAYS)),
    st.none() | st.floats(1, 9),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(CLOSES)
def test_wide_to_long_restores_bars_and_pads_gaps(spark, closes):
    rows = [bar(symbol, day, close) for (symbol, day), close in closes.items()]
    wide_df = align_symbols(table(spark, HISTORY, rows * 2), SYMBOLS, nested=True)
    days = {day for _, day in closes}
    padded = [
        bar(symbol, day, closes.get((symbol, day)))
        for symbol in SYMBOLS
        for day in days
    ]
    expected = [[row[name] for name in BAR_COLUMNS] for row in padded]
    assert_rows(wide_to_long(wide_df, SYMBOLS), expected)


def test_flat_columns_are_named_by_symbol_and_field(spark):
    wide_df = align_symbols(
        table(spark, HISTORY, [bar("BRK.B", DAYS[0])]), ["BRK.B", "ABSENT"]
    )
    assert wide_df.columns[:3] == ["date", "brk.b_close", "brk.b_open"]
    assert_rows(wide_df, [(DAYS[0], 10.0, 10.0, 10.0, 10.0, 100, *[None] * 5)])


def test_rejects_symbols_with_colliding_column_names(spark):
    with pytest.raises(SchemaError, match="apa"):
        align_symbols(table(spark, HISTORY, []), ["ApA", "APA"])


def test_drops_symbols_with_invalid_schema_and_loads_valid_symbols(spark):
    wide_df = spark.sql("""
        SELECT DATE'2024-05-01' AS Date,
               struct(5.5D Volume, 1 Low, 4 High, 2 Open, 3 Close, 9 Dividends) AS Good,
               struct(1 low, 4 high, 2 open, 3 close) AS short,
               struct(1 low, 4 high, 2 open, 3 close, 'many' volume) AS wordy,
               struct(1 low, 4 high, 2 open, 3 close, 3 Close, 5 volume) AS twice,
               7 AS flat
        """)
    symbols = ["GOOD", "SHORT", "WORDY", "TWICE", "FLAT", "ABSENT", "GOOD"]
    assert isolate_bad_columns(wide_df, symbols) == (
        ["GOOD"],
        [
            Rejection("SHORT", "missing field volume"),
            Rejection("WORDY", "field volume is not a number"),
            Rejection("TWICE", "repeated field close"),
            Rejection("FLAT", "not a group of fields"),
        ],
    )
    assert_rows(
        wide_to_long(wide_df, symbols), [(DAYS[0], "GOOD", 3.0, 2.0, 4.0, 1.0, 5)]
    )
    empty_df = wide_to_long(wide_df, ["SHORT", "ABSENT"])
    assert tuple(empty_df.columns) == BAR_COLUMNS and empty_df.isEmpty()
