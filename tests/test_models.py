import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from barlake.defaults import TRAIN_UNTIL
from barlake.models.market import market_model
from barlake.models.suspects import score_suspect_bars
from barlake.models.volume import fit_volume_model, forecast_volume
from barlake.schemas import CORPORATE_ACTIONS, HISTORY, PRICE_COLUMNS
from barlake.sources.tables import read_table
from tests.builders import FIRST_DAY, history, make_history_rows, table
from tests.compare import assert_rows


def test_market_model_recovers_exact_linear_fit(spark):
    index = np.random.default_rng(0).normal(0, 0.01, 30)
    returns = {
        "INDEX": index,
        "LEVERED": 0.001 + 2 * index,
        "FLAT": 0 * index,
        "SHORT": index[:19],
    }
    bars = history(
        spark, {ticker: np.exp(np.cumsum([0, *r])) for ticker, r in returns.items()}
    )
    fits = {
        "INDEX": (0.0, 1.0, 1.0),
        "LEVERED": (0.001, 2.0, 1.0),
        "FLAT": (0.0, 0.0, None),
    }
    assert_rows(
        market_model(bars, "INDEX"), [(name, 30, *fit) for name, fit in fits.items()]
    )
    assert_rows(
        market_model(bars, "FLAT"), [(name, 30, None, None, None) for name in fits]
    )


def test_forecast_beats_naive_baseline_on_held_out_bars(spark, sample_dir):
    forecast = forecast_volume(
        read_table(spark, sample_dir, "bar_history"), TRAIN_UNTIL
    )
    rows = forecast.rows.toPandas()
    rmses = [
        np.sqrt(np.mean((rows[name] - rows.actual) ** 2))
        for name in ("predicted", "naive")
    ]
    assert len(rows) >= 500 and rmses[0] <= 0.92 * rmses[1]
    assert [forecast.model_error, forecast.naive_error] == pytest.approx(rmses)


def test_forecast_has_no_lookahead_bias(spark, awkward_dir):
    bars = read_table(spark, awkward_dir, "bar_history")
    cutoff = date(2024, 5, 15)
    traded_on_cutoff = (col("date") == cutoff) & (col("volume") > 0)
    modified_df = bars.withColumn(
        "volume", when(traded_on_cutoff, 1).otherwise(col("volume"))
    )
    full_forecast, truncated_forecast = (
        forecast_volume(df, TRAIN_UNTIL).rows.drop("actual")
        for df in (bars, modified_df.where(col("date") <= cutoff))
    )
    assert_rows(truncated_forecast, full_forecast.where(col("date") <= cutoff))


@pytest.mark.parametrize("training_days", [-1, 20])
def test_forecasts_require_five_prior_traded_bars_and_are_finite(spark, training_days):
    rows = make_history_rows(
        {f"S{symbol_index}": [1.0] * 30 for symbol_index in range(6)}
    )
    for row, volume in zip(rows, (None, 0, -5)):
        row["volume"] = volume
    train_until = FIRST_DAY + timedelta(training_days)
    expected = [
        (f"S{symbol_index}", FIRST_DAY + timedelta(day), *[math.log(100)] * 3)
        for symbol_index in range(6)
        for day in range(max(training_days + 1, 5 if symbol_index else 8), 30)
    ]
    assert_rows(
        forecast_volume(table(spark, HISTORY, rows * 2), train_until).rows, expected
    )


def test_weights_shift_gradually_from_prior_with_each_training_row(spark):
    columns = ("level", "last_bar", "last_two", "last_week", "ever", "actual")
    schema = ", ".join(f"{name} double" for name in columns)

    def fit_last_bar_weight(num_rows: int) -> float:
        features = spark.createDataFrame(
            [(0.0, 0.3, 0.0, 0.0, 0.0, 0.3)] * num_rows, schema
        )
        return fit_volume_model(features).weights["last_bar"]

    weights = [fit_last_bar_weight(num_rows) for num_rows in (0, 48, 49, 50, 51)]
    assert weights[0] == 0.2 and weights[1] > 0.3
    assert all(0 < step < 0.003 for step in np.diff(weights[1:]))


def scale_columns(row, factor, columns=(*PRICE_COLUMNS, "adj_close")):
    row.update({column: row[column] * factor for column in columns})


def generate_market_bars(symbols=20, days=200):
    """Generate bars per symbol. All crash on day 100 and recover; the last is highly volatile."""
    rng = np.random.default_rng(0)
    market_returns = rng.normal(0, 0.008, days)
    market_returns[[100, 101]] = -0.2, 0.2
    bars = []
    for i in range(symbols):
        returns = market_returns + rng.standard_t(4, days) * (
            0.05 if i == symbols - 1 else 0.008
        )
        bars.append(make_history_rows({str(i): 50 * np.exp(np.cumsum(returns))}))
        for row in bars[i]:
            range_factor = 1 + abs(rng.normal(0.01, 0.004))
            row.update(
                high=row["close"] * range_factor, low=row["close"] / range_factor
            )
            row.update(volume=int(rng.lognormal(10, 0.4)))
    return bars


def add_market_events(bars):
    """Add a permanent price drop, a split and a large dividend; return both corporate actions."""
    for row in bars[0][50:]:
        scale_columns(row, 0.4)
    for row in bars[1][:60]:
        scale_columns(row, 4, PRICE_COLUMNS)
    for row in bars[2][:70]:
        scale_columns(row, 1 / 0.7, PRICE_COLUMNS)
    split = {
        "ticker": "1",
        "ex_date": bars[1][60]["date"],
        "kind": "split",
        "ratio": 4.0,
    }
    dividend = {"ticker": "2", "ex_date": bars[2][70]["date"], "kind": "dividend"}
    dividend["amount"] = 0.3 * bars[2][69]["close"]
    return [{"action_id": 1, **split}, {"action_id": 2, **dividend}]


def inject_errors(bars):
    scale_columns(bars[3][30], 100)
    scale_columns(bars[4][40], 0.01)
    scale_columns(bars[4][41], 0.01)
    scale_columns(bars[5][-1], 100)
    scale_columns(bars[6][80], 1.5)
    scale_columns(bars[7][90], 10, ["high"])
    scale_columns(bars[8][110], 2, PRICE_COLUMNS)
    bars[9][120]["volume"] *= 10**9
    bars[10][130]["low"] = math.nan


INJECTED_ERRORS = {
    **dict.fromkeys([(3, 30), (4, 40), (4, 41), (5, 199), (6, 80)], "spike"),
    (7, 90): "range",
    (8, 110): "adjustment",
    (9, 120): "volume",
    (10, 130): "missing_value",
}


@pytest.fixture(scope="module")
def scores(spark):
    """Return the scored synthetic bars, keyed by (symbol index, day index)."""
    bars = generate_market_bars()
    actions = table(spark, CORPORATE_ACTIONS, add_market_events(bars))
    inject_errors(bars)
    rows = [row for symbol_bars in bars for row in symbol_bars]
    scored_rows = score_suspect_bars(
        table(spark, HISTORY, rows + rows[:50]), actions
    ).collect()
    assert len(scored_rows) == len(rows)
    return {(int(row.ticker), (row.date - FIRST_DAY).days): row for row in scored_rows}


def test_injected_errors_rank_highest_with_expected_reasons(scores):
    top_ranked = {
        key: row.reason
        for key, row in scores.items()
        if row.rank < len(INJECTED_ERRORS)
    }
    assert top_ranked == INJECTED_ERRORS
    assert [key for key, row in scores.items() if row.breaks_rule] == [(10, 130)]


def test_extreme_errors_do_not_tie_and_scores_are_stable_in_small_markets(spark):
    def score_market(symbols: int) -> dict:
        bars = generate_market_bars(symbols=8)[:symbols]
        scale_columns(bars[1][30], 1e60)
        scale_columns(bars[2][30], 1e90)
        history_df = table(
            spark, HISTORY, [row for symbol_bars in bars for row in symbol_bars]
        )
        scored_rows = score_suspect_bars(
            history_df, table(spark, CORPORATE_ACTIONS, [])
        ).collect()
        return {
            (int(row.ticker), (row.date - FIRST_DAY).days): row for row in scored_rows
        }

    four_symbol_scores = score_market(4)
    five_symbol_scores = score_market(5)
    assert (five_symbol_scores[2, 30].rank, five_symbol_scores[1, 30].rank) == (1, 2)
    assert abs(four_symbol_scores[0, 100].score - five_symbol_scores[0, 100].score) < 1


def test_market_events_and_bars_adjacent_to_errors_score_low(scores):
    events = [
        (0, 50),
        (1, 60),
        (2, 70),
        *((symbol_index, 100) for symbol_index in range(20)),
    ]
    neighbours = [(3, 29), (3, 31), (8, 111)]
    assert max(scores[key].score for key in events + neighbours) < 3


def test_scores_are_calibrated_to_tail_probability(scores):
    assert 0.01 < np.mean([row.score > 2 for row in scores.values()]) < 0.06


def test_ranks_match_scores_on_edge_case_data(spark, awkward_dir):
    bars = read_table(spark, awkward_dir, "bar_history")
    scored = score_suspect_bars(
        bars, read_table(spark, awkward_dir, "corporate_actions")
    ).toPandas()
    assert len(scored) == bars.distinct().count()
    assert (
        np.isfinite(scored.score).all()
        and scored.score.min() >= 0
        and scored.reason.notna().all()
    )
    expected = scored.groupby("breaks_rule").score.rank(method="min", ascending=False)
    assert list(scored["rank"]) == list(expected)
