"""Small input tables in which odd values are the rule. All of it is made up for the tests.

The tables keep only the promises that the jobs rely on: keys are never null, and rows that agree
in their key are copies.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.defaults import CORE_SYMBOLS
from barlake.schemas import PRICE_COLUMNS
from barlake.sources.replies import UNADJUSTED_LABELS
from barlake.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

EDGE_CASE_TICKERS = "0050|50|^A|A.B|A=X|A/W|ApA|APA|A U|A |Ａ|😀|%2F|".split("|")
TICKERS = [*CORE_SYMBOLS[:-1], *EDGE_CASE_TICKERS]

# Dates around the boundaries of the queried months, plus some malformed values.
DATE_STRINGS = [
    *(
        "2024-02-29",
        "2024-03-01",
        "2024-03-15",
        "2024-03-31",
        "2024-04-01",
        "2024-04-30",
    ),
    *("2024-05-02", "2024-03-15 ", "2024-3-9", "20240310", ""),
]
TRADE_DAYS = [
    datetime(2024, *day) for day in ((3, 10), (4, 30), (5, 1), (5, 31), (6, 1))
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=1, minutes=59, seconds=30),
    timedelta(hours=2, minutes=30),
    timedelta(hours=9, minutes=30),
    timedelta(hours=9, minutes=35, microseconds=-1),
    timedelta(hours=9, minutes=35),
    timedelta(days=1, microseconds=-1),
]
DELAYS = [timedelta(seconds=s) for s in (-5, 0, 60, 60.000001, 3600, 3 * 86400)]
EDGE_CASE_PRICES = [None, NAN, INF, -INF, 0.0, -3.5]
EDGE_CASE_VOLUMES = [None, 0, -7, 2**31, 2**53 + 1]
EDGE_CASE_FLOAT_VOLUMES = [None, NAN, INF, 12.9, -12.9, 2.0**63, -(2.0**63), 1e30]


def _make_quote_type(**fields: pa.DataType) -> pa.StructType:
    return pa.struct(
        {**dict.fromkeys(("open", "high", "low", "close"), pa.float64()), **fields}
    )


WIDE_SCHEMA = pa.schema(
    {
        "frame_id": pa.int64(),
        "date": pa.timestamp("us"),
        "zuqa": _make_quote_type(volume=pa.int64()),
        **dict.fromkeys(
            ("qevu", "xolu", "kwez"), _make_quote_type(volume=pa.float64())
        ),
        "vyko": pa.struct(dict.fromkeys(("volume", *PRICE_COLUMNS), pa.float64())),
        "juze": _make_quote_type(volume=pa.float64(), dividends=pa.float64()),
        "ybro": _make_quote_type(),
    }
)
SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()}
SCHEMAS["wide_frames"] = WIDE_SCHEMA


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet with small row groups. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "bar_history": _add_duplicates(rng, _make_history(rng)),
        "corporate_actions": _add_duplicates(rng, _make_corporate_actions(rng)),
        "landed_bars": _add_duplicates(rng, _make_landed_bars(rng)),
        "load_runs": _make_load_runs(),
        "provider_replies": _make_replies(rng),
        "staff": _make_staff(rng),
        "stored_prices": _add_duplicates(rng, _stored(rng)),
        "symbol_changes": _make_symbol_changes(rng),
        "ticks": _add_duplicates(rng, _make_ticks(rng)),
        "watchlists": _make_watchlists(rng),
        "wide_frames": _make_wide_frames(rng),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, and add skew by repeating one to about a third of the table."""
    rows = [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[rng.choice(rows)] * (len(rows) // 2),
    ]
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng: random.Random, default, edge_cases: list, probability: float):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_bar(rng: random.Random, scale: float = 1.0) -> dict:
    if rng.random() < 0.15:
        return dict.fromkeys((*PRICE_COLUMNS, "volume"))
    prices = {
        column: _maybe_edge_case(rng, 10.0 * scale, [*EDGE_CASE_PRICES, 11.0], 0.12)
        for column in PRICE_COLUMNS
    }
    return {**prices, "volume": _maybe_edge_case(rng, 100, EDGE_CASE_VOLUMES, 0.15)}


def _make_history(rng: random.Random) -> list[dict]:
    start = date(2023, 12, 20)
    days = [day for n in range(170) if (day := start + timedelta(n)).weekday() < 5]
    sector_returns = [[rng.gauss(0, 0.02) for _ in days] for _ in range(3)]
    rows = []
    for index, ticker in enumerate([*TICKERS, "UNWATCHED"]):
        start_offset = (
            rng.choice([0, 0, 0, 40, len(days) - 22, len(days) - 1]) if index else 0
        )
        noise_stddev = rng.choice([0.002, 0.008, 0.03])
        base_price = 50.0
        for day, sector_return in list(zip(days, sector_returns[index % 3]))[
            start_offset:
        ]:
            base_price *= (
                1
                if ticker == "A.B"
                else math.exp(sector_return + rng.gauss(0, noise_stddev))
            )
            halted = index % 4 == 1 and date(2024, 5, 6) < day < date(2024, 5, 20)
            if rng.random() < 0.06 or halted:
                continue
            close = base_price * (
                _maybe_edge_case(rng, 1, [100, 0.01], 0.03) if index % 5 == 2 else 1
            )
            prices = {
                "open": close,
                "high": close * 1.01,
                "low": close * 0.99,
                "close": close,
            }
            edge_cases = [*EDGE_CASE_PRICES, 1.0]
            prices = {
                name: _maybe_edge_case(rng, value, edge_cases, 0.02)
                for name, value in prices.items()
            }
            adj_close = _maybe_edge_case(rng, close / 2, EDGE_CASE_PRICES, 0.03)
            volume = _maybe_edge_case(
                rng, rng.randrange(1000, 9000), EDGE_CASE_VOLUMES, 0.04
            )
            values = {**prices, "adj_close": adj_close, "volume": volume}
            rows.append({"ticker": ticker, "date": day, **values})
    return [*rows, {"ticker": "NOPRICES", "date": date(2024, 5, 11)}]


def _make_corporate_actions(rng: random.Random) -> list[dict]:
    days = [date(2023, 1, 1), date(2024, 4, 30), date(2024, 5, 1), date(2024, 5, 11)]
    days += [date(2024, 5, 31), date(2025, 1, 1)]
    return [
        {
            "action_id": action_id,
            "ticker": rng.choice([*TICKERS, "UNKNOWN"]),
            "ex_date": rng.choice(days),
            "kind": rng.choice(["split", "dividend", "dividend", "Split"]),
            "ratio": _maybe_edge_case(
                rng, rng.choice([2.0, 0.1]), EDGE_CASE_PRICES, 0.3
            ),
            "amount": _maybe_edge_case(rng, 0.5, [*EDGE_CASE_PRICES, 1e6], 0.4),
        }
        for action_id in range(120)
    ]


def _make_load_runs() -> list[dict]:
    days = [date(2024, 3, 31), date(2024, 4, 29), date(2024, 4, 30), date(2024, 5, 1)]
    days += [date(2024, 5, 1), date(2024, 5, 11), date(2024, 5, 20), date(2024, 5, 31)]
    started_at = datetime(2024, 5, 1, 9)
    return [
        {
            "load_id": load_id,
            "as_of": day,
            "started_at": started_at,
            "run_kind": "scheduled",
        }
        for load_id, day in enumerate(days, start=-1)
    ]


def _make_landed_bars(rng: random.Random) -> list[dict]:
    noon = datetime(2024, 5, 15, 12)
    timestamps = [
        noon - timedelta(3),
        noon,
        noon + timedelta(microseconds=1),
        noon + timedelta(3),
    ]
    rows = []
    for load_id in (0, 1, 2, 4, 5, 99):
        for ticker in rng.sample(TICKERS, 14):
            scale, landed_at = rng.choice([1.0, 1.0, 0.5, 1.0005]), rng.choice(
                timestamps
            )
            load_metadata = {
                "load_id": load_id,
                "ticker": ticker,
                "landed_at": landed_at,
            }
            rows += [
                {**load_metadata, "date": day, **_make_bar(rng, scale)}
                for day in rng.sample(DATE_STRINGS, rng.choice([1, 8, 10]))
            ]
    return rows


def _stored(rng: random.Random) -> list[dict]:
    tickers = [*TICKERS[1:], "UNWATCHED"]
    return [
        {
            "date": rng.choice(DATE_STRINGS),
            "ticker": rng.choice(tickers),
            **_make_bar(rng),
        }
        for _ in range(500)
    ]


def _make_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for trade_id in range(-50, 900):
        traded_at = rng.choice(TRADE_DAYS) + rng.choice(TIMES_OF_DAY)
        rows.append(
            {
                "trade_id": trade_id,
                "ticker": _maybe_edge_case(
                    rng, TICKERS[0], [*TICKERS, "NOHISTORY"], 0.67
                ),
                "traded_at": traded_at,
                "price": _maybe_edge_case(
                    rng, round(rng.uniform(45, 55), 2), EDGE_CASE_PRICES, 0.2
                ),
                "shares": _maybe_edge_case(
                    rng, rng.choice([1, 99, 100, 500]), EDGE_CASE_VOLUMES, 0.3
                ),
                "venue": rng.choice(["NORV", "norv", "", None]),
                "received_at": traded_at + rng.choice(DELAYS),
            }
        )
    return rows


def _make_replies(rng: random.Random) -> list[dict]:
    days = [datetime(2024, *day) for day in ((2, 29), (3, 1), (3, 31, 23), (4, 30))]
    days += [datetime(2024, *day) for day in ((5, 1), (5, 31), (5, 31, 16), (6, 1))]
    rows = []
    for reply_id in range(150):
        dates = rng.sample(days, rng.choice([0, 3, 8, 8]))
        quotes = [
            {"label": label, "series": _make_series(rng, label, len(dates))}
            for label in UNADJUSTED_LABELS
        ]
        rng.shuffle(quotes)
        reply = {
            "reply_id": reply_id,
            "ticker": rng.choice([*TICKERS[1:], "UNWATCHED"]),
            "as_of": rng.choice([date(2024, 3, 31), date(2024, 5, 31)]),
            "fetched_at": datetime(2024, 6, 1),
            "error": None,
            "dates": dates,
            "quotes": quotes,
        }
        for _ in range(rng.choice([0, 0, 1, 2])):
            reply |= _make_reply_anomaly(rng, dates, reply["quotes"] or quotes)
        rows.append(reply)
    return rows


def _make_series(rng: random.Random, label: str, length: int) -> list[float | None]:
    edge_cases = EDGE_CASE_FLOAT_VOLUMES if label == "Volume" else EDGE_CASE_PRICES
    return [
        _maybe_edge_case(rng, float(rng.randrange(5, 50)), edge_cases, 0.2)
        for _ in range(length)
    ]


def _make_reply_anomaly(rng: random.Random, dates: list, quotes: list) -> dict:
    """Return a field override that injects one defect or harmless anomaly into a reply."""
    first, *rest = quotes
    first = first or {"label": "Close", "series": []}
    label = first["label"] or "Open"
    relabelled = {**first, "label": rng.choice([label.upper(), label + " ", None])}
    extra = {"label": rng.choice([label.lower(), "ÉX", "éx"]), "series": None}
    return rng.choice(
        [
            {"error": rng.choice(["", "too many requests"])},
            {"dates": rng.choice([None, [None, *dates[1:]]])},
            {"quotes": rng.choice([None, [], rest])},
            {"quotes": [*quotes, first]},
            {"quotes": [{**first, "series": rng.choice([None, [1.0] * 99])}, *rest]},
            {"quotes": [relabelled, *rest]},
            {"quotes": [None, *quotes, extra]},
        ]
    )


def _make_watchlists(rng: random.Random) -> list[dict]:
    entries = [*TICKERS, "NOPRICES", "NOHISTORY", "zuqa", "A,B", None]
    watchlists = [rng.choices(entries, k=rng.choice([1, 2, 3, 6])) for _ in range(25)]
    watchlists += [
        [None],
        TICKERS[::2],
        TICKERS[1::2],
        ["apa", " ApA", "ＱＥＶＵ", "XOLU, vyko,XOLU,"],
    ]
    return [
        {"list_id": list_id, "slot": slot, "ticker": ticker}
        for list_id, tickers in enumerate(watchlists)
        for slot, ticker in enumerate(tickers, start=1)
    ]


def _make_symbol_changes(rng: random.Random) -> list[dict]:
    start = date(2020, 1, 1)
    changes = [
        (*rng.choices(EDGE_CASE_TICKERS, k=2), start + timedelta(n % 8))
        for n in range(80)
    ]
    changes += [(f"T{n}", f"T{n + 1}", start + timedelta(n)) for n in range(37)]
    rng.shuffle(changes)
    return [
        {
            "change_id": change_id,
            "old_ticker": old,
            "new_ticker": new,
            "changed_on": day,
        }
        for change_id, (old, new, day) in enumerate(changes)
    ]


def _make_staff(rng: random.Random) -> list[dict]:
    texts = [None, "", " ", "HR", "hr", "HR ", "é", "e\u0301", "인사", 'a,"b"\t\n']
    edge_case_salaries = [None, 0, -5, 2**40, -(2**50)]
    rows = [
        {
            "name": rng.choice(texts),
            "team": rng.choice(texts),
            "salary": _maybe_edge_case(
                rng, rng.randrange(4000, 4020), edge_case_salaries, 0.3
            ),
        }
        for _ in range(200)
    ]
    extreme_salary_rows = [{"team": "pair", "salary": salary} for salary in (-1, 2**41)]
    return [*rows, {"team": "unpaid"}, *extreme_salary_rows]


def _make_wide_frames(rng: random.Random) -> list[dict]:
    def make_quote(quote_type: pa.StructType) -> dict | None:
        values = {
            field.name: _maybe_edge_case(rng, rng.uniform(5, 9), EDGE_CASE_PRICES, 0.3)
            for field in quote_type
        }
        if "volume" in values:
            is_integer = pa.types.is_integer(quote_type.field("volume").type)
            values["volume"] = rng.choice(
                EDGE_CASE_VOLUMES if is_integer else EDGE_CASE_FLOAT_VOLUMES
            )
        return _maybe_edge_case(rng, values, [None], 0.1)

    return [
        {
            "frame_id": frame_id,
            "date": datetime(2024, 3, day),
            **{
                field.name: make_quote(field.type)
                for field in WIDE_SCHEMA
                if pa.types.is_struct(field.type)
            },
        }
        for frame_id in range(3)
        for day in range(5, 15)
    ]
