"""Test the optimisations that keep an epoch's per-row cost from growing with the row count."""

import numpy as np
import pytest

from statloom.models.layers import ACTIVATIONS, Architecture
from statloom.models.neural import Network, TrainingConfig, _NetworkTrainer
from statloom.models.newton import sigmoid
from tests.support import measure_peak_memory


def test_optimiser_moments_never_become_subnormal_with_zero_gradient():
    rng = np.random.default_rng(0)
    architecture = Architecture()
    trainer = _NetworkTrainer.start(
        Network(
            architecture,
            TrainingConfig(batch_size=1),
            architecture.initial_weights(1, rng),
        )
    )
    trainer.state[1] = 1e-9
    n_rows, states, _, _ = trainer.train(
        np.tile(np.float32([1, 0, 1]), (1_000, 1)), rng
    )
    assert np.abs(states[states != 0] / n_rows).min() >= np.finfo(np.float32).tiny


def test_inference_peak_memory_is_below_input_size():
    rng = np.random.default_rng(0)
    architecture = Architecture((64, 32), batch_norm=True)
    weights = architecture.initial_weights(10, rng)
    inputs = rng.normal(size=(20_000, 10))
    assert (
        measure_peak_memory(lambda: architecture.output(weights, inputs))
        < inputs.nbytes
    )
    np.testing.assert_allclose(
        architecture.output(weights, inputs)[-3:],
        architecture.output(weights, inputs[-3:]),
    )


@pytest.mark.parametrize(
    "name, plain", [("relu", lambda x: np.maximum(x, 0)), ("sigmoid", sigmoid)]
)
def test_activations_are_applied_in_place(name, plain):
    values = np.random.default_rng(0).normal(size=(8, 128, 64)).astype(np.float32)
    expected = plain(values)
    assert measure_peak_memory(lambda: ACTIVATIONS[name][0](values)) < values.nbytes / 2
    np.testing.assert_array_equal(values, expected)
