import math
import time
from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from barlake.schemas import REPLIES, SYMBOLS
from barlake.sources.provider import LiveProvider, RecordedProvider, fetch_bars
from barlake.sources.replies import (
    UNADJUSTED_LABELS,
    isolate_bad_symbols,
    validate_replies,
)
from tests.builders import make_reply, table
from tests.compare import assert_rows

START, END = date(2024, 5, 1), date(2024, 5, 31)
ONE_DAY = {"2024-05-02": 1.0}


def watchlist(spark, *tickers):
    return table(spark, SYMBOLS, [{"ticker": ticker} for ticker in tickers])


def made_up_download(call_log: str):
    """Return a fake download function whose response layout or failure depends on the symbol."""

    def download(symbol, start, end):
        with open(call_log, "a") as log:
            log.write(f"{symbol} {start} {end}\n")
        if symbol == "DOWN":
            raise TimeoutError("no answer")
        values = {
            "Open": 1,
            "High": 4.0,
            "Low": math.nan,
            "Close": 3.0,
            "Volume": 7.9,
            "Note": "x",
        }
        pdf = pd.DataFrame(
            values, pd.to_datetime(["2024-04-30", "2024-05-01", "2024-05-31"])
        )
        multi_symbol_pdf = pd.concat(
            {"OTHER": pdf.head(1), symbol: pdf}, axis="columns"
        )
        return {
            "BY_SYMBOL": multi_symbol_pdf,
            "BY_LABEL": multi_symbol_pdf.swaplevel(axis="columns"),
            "LEFT_OUT": multi_symbol_pdf.drop(columns=symbol, level=0),
            "TOKYO": pdf.tz_localize("Asia/Tokyo"),
            "COLUMN": pdf.rename_axis("Date").reset_index(),
            "SHORT": pdf.drop(columns="Volume"),
            "UNDATED": pdf.reset_index(drop=True),
            "QUIET": pdf.iloc[:0],
            "NOTHING": None,
        }.get(symbol, pdf)

    return download


def test_fetches_each_symbol_once_and_isolates_failures(spark, folder):
    successful = ["PLAIN", "TOKYO", "COLUMN", "BY_SYMBOL", "BY_LABEL"]
    failing = ["DOWN", "SHORT", "UNDATED", "NOTHING", "LEFT_OUT"]
    symbols = [*successful, "QUIET", *failing]
    watchlist_df = watchlist(spark, *symbols, "PLAIN", None)
    fetched_df = fetch_bars(watchlist_df, made_up_download(folder("calls")), START, END)

    values = 3.0, 1.0, 4.0, None, 7, None
    expected = [(day, ticker, *values) for ticker in successful for day in (START, END)]
    assert_rows(fetched_df.where("error IS NULL"), expected)
    errors = {
        row.ticker: row.error for row in fetched_df.where("error IS NOT NULL").collect()
    }
    assert set(errors) == set(failing)
    assert errors["DOWN"] == "provider_error: TimeoutError: no answer"
    assert errors["SHORT"] == "missing_field: Volume"
    call_counts = Counter(Path(folder("calls")).read_text().splitlines())
    assert call_counts == {f"{symbol} {START} {END}": 1 for symbol in symbols}


def test_live_provider_respects_connection_limit(spark, folder):
    provider = LiveProvider(made_up_download(folder("calls")), connections=2)
    replies_df = provider.answer(watchlist(spark, *"ABCDEFGH"), START, END)
    assert replies_df.count() == 8 and len(replies_df.inputFiles()) <= 2


def test_recorded_provider_returns_latest_reply(spark):
    recorded_replies = [
        make_reply(1, "A", ONE_DAY),
        make_reply(2, "A", {"2024-05-02": 2.0}),
        make_reply(3, "B", ONE_DAY),
        make_reply(4, "B", {}, error=""),
    ]
    provider = RecordedProvider(table(spark, REPLIES, recorded_replies))
    fetched_df = fetch_bars(watchlist(spark, "A", "B", "C"), provider, START, END)
    assert_rows(
        fetched_df.select("ticker", "close", "error"),
        [
            ("A", 2.0, None),
            ("B", None, "provider_error"),
            ("C", None, "provider_error: no reply"),
        ],
    )


def make_quotes(**overrides):
    """Build default quotes for one day. Each override maps a label to a list of series."""
    by_label = dict.fromkeys(UNADJUSTED_LABELS, [[1.0]]) | overrides
    return [
        {"label": label, "series": s}
        for label, entries in by_label.items()
        for s in entries
    ]


@pytest.mark.parametrize(
    ("changes", "fault"),
    [
        (
            {"quotes": [None, *make_quotes(close=[None], Low=[[math.nan]])]},
            (None, None),
        ),
        ({"error": "", "dates": None}, ("provider_error", None)),
        ({"dates": [None], "quotes": None}, ("bad_dates", None)),
        ({"quotes": None}, ("missing_field", "Open")),
        (
            {"quotes": make_quotes(Open=[[1.0], [1.0]], Volume=[])},
            ("missing_field", "Volume"),
        ),
        (
            {"quotes": make_quotes(Open=[[]], Close=[[1.0], [1.0]])},
            ("repeated_field", "Close"),
        ),
        ({"quotes": make_quotes(High=[None], Low=[[]])}, ("ragged_field", "High")),
    ],
)
def test_reports_first_validation_error(spark, changes, fault):
    result_df = validate_replies(
        table(spark, REPLIES, [make_reply(1, "A", ONE_DAY, **changes)])
    )
    assert_rows(result_df.select("reason", "field"), [fault])


def test_quarantines_invalid_replies_intact_and_returns_valid_replies(spark, folder):
    cases = {1: {"error": "busy"}, 2: {}, 3: {"dates": None}}
    raw_df = table(
        spark, REPLIES, (make_reply(n, "A", ONE_DAY, **kw) for n, kw in cases.items())
    )
    valid_df, _ = isolate_bad_symbols(raw_df, folder("quarantine"))
    assert_rows(valid_df, raw_df.where("reply_id = 2"))
    quarantined_df = spark.read.parquet(folder("quarantine"))
    assert_rows(quarantined_df.select(*REPLIES.names), raw_df.where("reply_id != 2"))
    assert_rows(
        quarantined_df.select("reply_id", "reason", "recovered"),
        [(1, "provider_error", True), (3, "bad_dates", False)],
    )


def test_undecodable_errors_and_timeouts_do_not_affect_other_symbols(spark):
    def download(symbol, start, end):
        if symbol == "GARBLED":
            # Synthetic error message with a lone surrogate, which is deliberately invalid UTF-8.
            raise OSError("bad byte \udcff")
        time.sleep(60 * (symbol == "HANGING"))
        return pd.DataFrame(
            dict.fromkeys(UNADJUSTED_LABELS, 1.0), pd.to_datetime([START])
        )

    provider = LiveProvider(download, connections=1, seconds=2)
    fetched_df = fetch_bars(
        watchlist(spark, "GARBLED", "HANGING", "FINE"), provider, START, END
    )
    assert_rows(
        fetched_df.select("ticker", "error"),
        [
            ("FINE", None),
            ("GARBLED", "provider_error: OSError: bad byte \\udcff"),
            ("HANGING", "provider_error: TimeoutError: no answer within 2 s"),
        ],
    )


@pytest.mark.parametrize(("last", "calls"), [("F", 2), ("DOWN", 5)])
def test_batches_requests_and_retries_symbols_individually_on_failure(
    spark, folder, last, calls
):
    call_log = folder("calls")

    def download(symbols, start, end):
        with open(call_log, "a") as log:
            log.write(f"{symbols}\n")
        if "DOWN" in symbols:
            raise OSError("refused")
        pdf = pd.DataFrame(
            dict.fromkeys(UNADJUSTED_LABELS, 1.0), pd.to_datetime([START])
        )
        return pd.concat(dict.fromkeys(symbols, pdf), axis="columns")

    provider = LiveProvider(download, connections=1, group_size=3)
    fetched_df = fetch_bars(watchlist(spark, *"ABCDE", last), provider, START, END)
    expected = [
        (symbol, None if symbol == "DOWN" else 1.0) for symbol in (*"ABCDE", last)
    ]
    assert_rows(fetched_df.select("ticker", "close"), expected)
    assert len(Path(call_log).read_text().splitlines()) == calls
