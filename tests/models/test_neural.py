"""Test gradients against finite differences, and training on nonlinear targets that require a hidden layer."""

import copy
from dataclasses import replace

import numpy as np
import pytest

from statloom.models.layers import ACTIVATIONS, Architecture
from statloom.models.neural import TrainingConfig, fit_networks
from tests.models.conftest import create_examples
from tests.support import reference_auc


@pytest.mark.parametrize("activation", ACTIVATIONS)
@pytest.mark.parametrize(
    "batch_norm, dropout, task",
    [(False, 0.0, "regression"), (True, 0.3, "classification")],
)
def test_gradient_matches_finite_differences(activation, batch_norm, dropout, task):
    rng = np.random.default_rng(0)
    architecture = Architecture((5, 3), activation, batch_norm, dropout)
    weights = {
        name: values + rng.random(values.shape) / 5
        for name, values in architecture.initial_weights(4, rng).items()
    }
    inputs = rng.normal(size=(20, 4))
    targets = rng.integers(2, size=20)

    def loss_fn(outputs):
        losses, output_gradients = TrainingConfig(task).losses(outputs, targets)
        return losses.sum(), output_gradients

    def compute_loss_and_gradients(weight_overrides):
        return architecture.gradient(
            copy.deepcopy(weights | weight_overrides),
            inputs,
            loss_fn,
            np.random.default_rng(1),
        )

    for name, gradient in compute_loss_and_gradients({})[1].items():
        direction = rng.normal(size=gradient.shape) * 1e-6
        difference = (
            compute_loss_and_gradients({name: weights[name] + direction})[0]
            - compute_loss_and_gradients({name: weights[name] - direction})[0]
        )
        assert difference == pytest.approx(
            2 * (gradient * direction).sum(), rel=1e-4, abs=1e-12
        )


@pytest.fixture(scope="module")
def plane() -> np.ndarray:
    return np.random.default_rng(2).normal(size=(9_000, 2))


def test_xor_requires_hidden_layer_and_training_is_deterministic(spark, plane):
    labels = (plane.prod(axis=1) > 0).astype(int)
    train = create_examples(spark, plane[:8_000], labels[:8_000])
    architectures = [Architecture(), Architecture((16,), "relu", True, 0.1)]
    config = TrainingConfig(monitor="auc", patience=2, max_epochs=8)
    linear, mlp = fit_networks(train, architectures, config)
    assert (
        reference_auc(labels[8_000:], linear.predict(plane[8_000:]))
        < 0.6
        < 0.97
        < reference_auc(labels[8_000:], mlp.predict(plane[8_000:]))
    )
    for network in (linear, mlp):
        assert network.best_epoch == 1 + np.argmax(
            [epoch.val_auc for epoch in network.history]
        )
        assert [epoch.number for epoch in network.history] == list(
            range(1, min(network.best_epoch + 2, 8) + 1)
        )
    (retrained,) = fit_networks(
        replace(train, rows=train.rows.repartition(3)), architectures[1:], config
    )
    assert retrained.history == mlp.history


def test_regression_predictions_and_loss_use_original_target_scale(spark, plane):
    targets = (
        500
        + 40 * np.abs(plane[:, 0])
        + 5 * np.random.default_rng(3).normal(size=len(plane))
    )
    (network,) = fit_networks(
        create_examples(spark, plane[:8_000], targets[:8_000]),
        [Architecture((16, 8))],
        TrainingConfig("regression", max_epochs=15),
    )
    assert np.mean(
        np.square(network.predict(plane[8_000:]) - targets[8_000:])
    ) == pytest.approx(25, rel=0.2)
    assert network.history[network.best_epoch - 1].val_loss == pytest.approx(
        25, rel=0.2
    )


def test_rejects_invalid_config_and_insufficient_data(spark, plane):
    with pytest.raises(ValueError, match="activation"):
        Architecture((4,), "swish")
    with pytest.raises(ValueError, match="monitor"):
        TrainingConfig("regression", "auc")
    with pytest.raises(ValueError, match="too few"):
        fit_networks(
            create_examples(spark, plane[:1], np.ones(1)),
            [Architecture()],
            TrainingConfig(),
        )
