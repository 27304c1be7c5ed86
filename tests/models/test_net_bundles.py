"""Test that vectorised training shares work across blocks and matches per-block training exactly."""

import numpy as np
import pytest

from statloom.models.layers import ACTIVATIONS, Architecture
from statloom.models.neural import (
    Network,
    TrainingConfig,
    _NetworkTrainer,
    _train_blocks_vectorised,
    fit_networks,
)
from statloom.plans import passes
from statloom.plans.compact import compress_matrix


def create_learners(
    *architectures: Architecture, task: str = "classification"
) -> list[_NetworkTrainer]:
    rng = np.random.default_rng(0)
    return [
        _NetworkTrainer.start(
            Network(
                architecture, TrainingConfig(task), architecture.initial_weights(3, rng)
            )
        )
        for architecture in architectures
    ]


def train_in_lockstep(
    trainers: list[_NetworkTrainer], matrices: list[np.ndarray]
) -> list[list[tuple]]:
    blocks = [
        (compress_matrix(matrix), np.arange(len(matrix)), np.random.default_rng(seed))
        for seed, matrix in enumerate(matrices)
    ]
    return _train_blocks_vectorised(trainers, blocks)


def test_bundling_blocks_does_not_change_training_history(spark, examples, monkeypatch):
    monkeypatch.setattr(passes, "MIN_BLOCKS", 3 * spark.sparkContext.defaultParallelism)
    histories = []
    for bundle_size in (1, 3):
        monkeypatch.setattr(passes, "BLOCKS_PER_BUNDLE", bundle_size)
        with examples.blocks() as blocks, blocks.bundled(len) as block_sizes:
            assert block_sizes.summarise(int) == examples.n_rows
            assert (
                block_sizes.summarise_together(
                    lambda bundle: [len(bundle)] * len(bundle), max
                )
                == bundle_size
            )
        (network,) = fit_networks(
            examples,
            [Architecture((4,), "relu", True, 0.1)],
            TrainingConfig(monitor="auc", max_epochs=2),
        )
        histories.append(network.history)
    assert histories[0] == histories[1]


def test_networks_differing_only_in_activation_share_dropout_masks(monkeypatch):
    original_dropout_factors = Architecture.dropout_factors
    calls = []

    def spy_dropout_factors(architecture, *args):
        calls.append(architecture.hidden)
        return original_dropout_factors(architecture, *args)

    monkeypatch.setattr(Architecture, "dropout_factors", spy_dropout_factors)
    architectures = [
        Architecture(hidden, activation, True, 0.2)
        for hidden in ((6,), (4,))
        for activation in ACTIVATIONS
    ]
    train_in_lockstep(
        create_learners(*architectures), [np.ones((100, 5), np.float32)] * 2
    )
    assert calls == [(6,), (4,)]
