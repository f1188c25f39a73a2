"""Predefined queries that fit and apply a model to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barlake import defaults
from barlake.models import factors, market, suspects, volume
from barlake.sources.tables import read_table
from barlake.storage.scratch import new_scratch_path


def market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's alpha and beta against the index fund."""
    return market.market_model(
        read_table(spark, data_dir, "bar_history"), defaults.INDEX_FUND
    )


def market_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily values of the top five risk factors and return each symbol's loadings."""
    history = read_table(spark, data_dir, "bar_history")
    return factors.write_risk_factors(history, new_scratch_path(spark, "factor-values"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of each bar after April using a model trained on the earlier bars."""
    history = read_table(spark, data_dir, "bar_history")
    return volume.forecast_volume(history, defaults.TRAIN_UNTIL).rows


def suspect_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every bar in the history by how likely it is to be a provider error."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return suspects.score_suspect_bars(
        read_table(spark, data_dir, "bar_history"), actions
    )
