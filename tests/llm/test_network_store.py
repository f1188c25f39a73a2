import numpy as np
import pytest

from barlake.llm.html_labeller import BlockLabeller
from barlake.llm.network_store import (
    load_labeller,
    load_tagger,
    save_labeller,
    save_tagger,
)
from barlake.llm.pii_tagger import Tagger

WEIGHTS = {
    "transposed": np.random.default_rng(0).normal(size=(3, 5)).astype(np.float32).T,
    "bias": np.array([0.1, -0.0, np.inf]),
    "scalar": np.array(2.5, np.float32),
    "empty": np.zeros((0, 4), np.float32),
}


def serialize_parameters(parameters):
    return {
        name: (array.dtype, array.shape, array.tobytes())
        for name, array in parameters.items()
    }


def test_tagger_round_trips_exactly_and_cannot_load_as_labeller(spark, folder):
    save_tagger(spark, Tagger(WEIGHTS), folder("tagger"))
    assert serialize_parameters(
        load_tagger(spark, folder("tagger")).parameters
    ) == serialize_parameters(WEIGHTS)
    with pytest.raises(ValueError, match="holds no labeller"):
        load_labeller(spark, folder("tagger"))


@pytest.mark.parametrize("slots", [{}, {"article": 1, "bias": 2, "größe": 3}])
def test_labeller_round_trip_preserves_vocabulary_and_weights(spark, folder, slots):
    save_labeller(spark, BlockLabeller(slots, WEIGHTS), folder("labeller"))
    loaded = load_labeller(spark, folder("labeller"))
    assert loaded.slots == slots and serialize_parameters(
        loaded.parameters
    ) == serialize_parameters(WEIGHTS)
