"""Persist trained networks as Parquet so later runs reproduce predictions without retraining.

Each model directory has one row per weight array. Spark writes it, so any Spark-supported storage
works. It contains only numbers and names, so loading a model never executes code.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from barlake.llm.html_labeller import BlockLabeller
from barlake.llm.pii_tagger import Tagger

_TAGGER = "tagger"
_LABELLER = "labeller"
_SLOTS = "slots"

Arrays = Mapping[str, np.ndarray]


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Save a PII tagger to a new directory."""
    _save_parameters(spark, {_TAGGER: tagger.parameters}, path)


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load a tagger saved by `save_tagger`, with bit-identical parameters."""
    return Tagger(_load_parameters(spark, path, _TAGGER)[_TAGGER])


def save_labeller(spark: SparkSession, labeller: BlockLabeller, path: str) -> None:
    """Save an HTML block labeller and its tag and class vocabulary to a new directory."""
    slots = {name: np.array(slot) for name, slot in labeller.slots.items()}
    _save_parameters(spark, {_LABELLER: labeller.parameters, _SLOTS: slots}, path)


def load_labeller(spark: SparkSession, path: str) -> BlockLabeller:
    """Load a labeller saved by `save_labeller`, with bit-identical parameters."""
    parts = _load_parameters(spark, path, _LABELLER)
    slots = {name: int(slot) for name, slot in parts.get(_SLOTS, {}).items()}
    return BlockLabeller(slots, parts[_LABELLER])


def _save_parameters(
    spark: SparkSession, parts: Mapping[str, Arrays], path: str
) -> None:
    rows = [
        dict(
            part=part,
            name=name,
            type=array.dtype.str,
            shape=array.shape,
            data=array.tobytes(),
        )
        for part, arrays in parts.items()
        for name, array in arrays.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def _load_parameters(
    spark: SparkSession, path: str, required_part: str
) -> dict[str, dict[str, np.ndarray]]:
    parts: dict[str, dict[str, np.ndarray]] = {}
    for row in spark.read.parquet(path).toArrow().to_pylist():
        array = np.frombuffer(row["data"], row["type"]).reshape(row["shape"])
        parts.setdefault(row["part"], {})[row["name"]] = array.copy()
    if required_part not in parts:
        raise ValueError(f"{path} holds no {required_part}")
    return parts
