from barlake.audit.entries import watchlist_corrections
from barlake.schemas import WATCHLISTS
from tests.builders import history, table
from tests.compare import assert_rows


def test_corrections_normalize_whitespace_and_fullwidth_characters(spark):
    cases = {
        "ZUQA\t": ["ZUQA"],
        "\u00a0zuqa\n": ["ZUQA"],
        "ＺＵＱＡ\u3000": ["ZUQA"],
        "ZUQA，QEVU": ["ZUQA", "QEVU"],
        "bcd u , ＢＣＤ\u3000Ｕ": ["BCD U", "BCD U"],
        "ZU QA": [None],
    }
    watchlists = table(
        spark, WATCHLISTS, [{"list_id": 1, "ticker": entry} for entry in cases]
    )
    bars = history(spark, dict.fromkeys(("ZUQA", "QEVU", "BCD U"), [1.0]))
    actual = watchlist_corrections(watchlists, bars).select("entry", "suggestion")
    assert_rows(
        actual,
        [(entry, ticker) for entry, tickers in cases.items() for ticker in tickers],
    )
