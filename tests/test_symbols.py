from datetime import timedelta

from barlake.corporate.symbols import with_current_tickers
from barlake.schemas import SYMBOL_CHANGES, SYMBOLS
from tests.builders import FIRST_DAY, table
from tests.compare import assert_rows

# (old ticker, new ticker, day offset) for each symbol change, ordered by change ID.
CHANGES = [
    *(("FIRST", "SECOND", 1), ("SECOND", "THIRD", 2)),
    *(("BACK", "AWAY", 1), ("AWAY", "BACK", 2)),
    *(("REUSED", "EARLY", 1), ("OTHER", "REUSED", 2), ("REUSED", "LATE", 3)),
    *(("HANDED", "HEIR", 1), ("TAKER", "HANDED", 1)),
    *(("TWICE", "WRONG", 1), ("TWICE", "RIGHT", 1)),
    ("SAME", "SAME", 1),
]
RETIRED = {
    "FIRST": ("THIRD", 1),
    "AWAY": ("BACK", 2),
    "REUSED": ("LATE", 3),
    "TWICE": ("RIGHT", 1),
}
KEPT = ["THIRD", "BACK", "HANDED", "SAME", "first", "", None]


def test_replaces_only_retired_tickers(spark, no_broadcasts):
    change_rows = [
        dict(
            zip(SYMBOL_CHANGES.names, (change_id, old, new, FIRST_DAY + timedelta(day)))
        )
        for change_id, (old, new, day) in enumerate(CHANGES)
    ]
    df = table(spark, SYMBOLS, [{"ticker": ticker} for ticker in [*RETIRED, *KEPT] * 2])
    replaced = [
        (new, old, FIRST_DAY + timedelta(day)) for old, (new, day) in RETIRED.items()
    ]
    expected = replaced + [(ticker, None, None) for ticker in KEPT]
    assert_rows(
        with_current_tickers(df, table(spark, SYMBOL_CHANGES, change_rows)),
        expected * 2,
    )
