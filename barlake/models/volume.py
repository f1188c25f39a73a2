"""Forecast each symbol's next-bar volume to help detect truncated or anomalous bars."""

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, row_number, sqrt

from barlake.operators.history import symbol_date_window
from barlake.storage.scratch import new_scratch_path, materialize

log = logging.getLogger(__name__)

MIN_HISTORY_BARS = 5

# The forecast is the trailing one-month mean, adjusted by how the other horizons differ from it.
_LEVEL_WINDOW_BARS = 20
_HORIZONS = {"last_bar": 1, "last_two": 2, "last_week": 5, "ever": None}

# The fit is regularized toward these priors, with a strength of about 50 typical rows.
_PRIOR_WEIGHTS = {"last_bar": 0.2, "last_two": 0.0, "last_week": 0.5, "ever": 0.0}
_WEIGHT_PENALTY = 5.0
_INTERCEPT_PENALTY = 50.0


@dataclass(frozen=True)
class VolumeModel:
    """Pooled linear model of log volume relative to each symbol's recent level."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        return sum(terms, col("level") + self.intercept)


@dataclass(frozen=True)
class VolumeForecast:
    """Forecasts for the held-out bars, with the RMSE of the model and of the naive baseline."""

    model: VolumeModel
    rows: DataFrame
    model_error: float | None
    naive_error: float | None


def forecast_volume(history: DataFrame, train_until: date) -> VolumeForecast:
    """Train on bars through `train_until` and make a one-step-ahead forecast for each later bar.

    `actual` is the bar's log volume, `naive` is the previous bar's, and `predicted` is the forecast.
    """
    is_training = col("date") <= lit(train_until)
    features = materialize(
        volume_features(history),
        new_scratch_path(history.sparkSession, "volume-features"),
    )
    model = fit_volume_model(features.filter(is_training))
    predictions = features.filter(~is_training).select(
        "ticker", "date", "actual", "naive", model.prediction().alias("predicted")
    )
    model_error, naive_error = predictions.agg(
        _rmse("predicted"), _rmse("naive")
    ).first()
    log.info(
        "error after %s: model %s, naive %s", train_until, model_error, naive_error
    )
    return VolumeForecast(model, predictions, model_error, naive_error)


def volume_features(history: DataFrame) -> DataFrame:
    """Build features for traded bars with enough history, using only the symbol's earlier bars."""
    traded_bars = (
        history.filter(col("volume") > 0).select("ticker", "date", "volume").distinct()
    )

    def trailing_mean(num_bars: int | None) -> Column:
        start = -num_bars if num_bars else Window.unboundedPreceding
        return avg("actual").over(symbol_date_window().rowsBetween(start, -1))

    means = traded_bars.withColumn("actual", F.log("volume")).select(
        "ticker",
        "date",
        "actual",
        lag("actual").over(symbol_date_window()).alias("naive"),
        trailing_mean(_LEVEL_WINDOW_BARS).alias("level"),
        *(trailing_mean(num_bars).alias(name) for name, num_bars in _HORIZONS.items()),
        row_number().over(symbol_date_window()).alias("bar"),
    )
    features = means.withColumns({name: col(name) - col("level") for name in _HORIZONS})
    return features.filter(col("bar") > MIN_HISTORY_BARS).drop("bar")


def fit_volume_model(features: DataFrame) -> VolumeModel:
    """Fit a ridge regression toward the prior weights in one pass, using the normal equations.

    Works for any row count: small inputs stay close to the priors, and empty input returns them.
    """
    inputs = [lit(1.0), *map(col, _HORIZONS)]
    terms = [*inputs, col("actual") - col("level")]
    sums = features.agg(
        *(F.sum(left * right) for left in inputs for right in terms)
    ).first()
    cross_products = np.array([total or 0.0 for total in sums]).reshape(
        len(inputs), len(terms)
    )
    penalty = np.diag([_INTERCEPT_PENALTY, *[_WEIGHT_PENALTY] * len(_HORIZONS)])
    prior = [0.0, *(_PRIOR_WEIGHTS[name] for name in _HORIZONS)]
    coefficients = np.linalg.solve(
        cross_products[:, :-1] + penalty, cross_products[:, -1] + penalty @ prior
    )
    # Round for reproducibility: the last digits depend on the order in which tasks finish.
    intercept, *weights = (round(float(weight), 9) for weight in coefficients)
    return VolumeModel(intercept, dict(zip(_HORIZONS, weights)))


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg(F.pow(col(prediction_col) - col("actual"), 2)))
