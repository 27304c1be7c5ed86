"""Data-parallel training of feed-forward networks, with early stopping.

Each epoch is one Spark pass. Every block runs Adam over its own mini-batches from a shared initial state, and the
resulting states are averaged, weighted by row count (Zinkevich et al. 2010). The same pass validates the previous
epoch's weights and is shared by all networks trained together. An exact validation AUC requires a shuffle, so it is
deferred and computed in one batch for all epochs that would run regardless of their AUC.

Each task processes the mini-batches of several blocks in lockstep. Every block keeps its own optimiser state, so the
result does not depend on how blocks are assigned to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, field, replace
from itertools import groupby, pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.models.features import SCORE_DIGITS, Examples
from statloom.models.layers import Architecture, Weights
from statloom.models.linear import safe_divide
from statloom.models.newton import sigmoid
from statloom.models.ranking import (
    SCORES_PER_RANGE,
    SCORE_COUNTS_SCHEMA,
    count_scores_by_range,
    compute_variant_aucs,
)
from statloom.operators.splits import plan_split
from statloom.plans.compact import CompressedMatrix, compress_matrix, decompress_matrix
from statloom.plans.passes import CachedBlocks

_ADAM_DECAYS = (0.9, 0.999)
# The Adam moments of a dead unit decay into subnormal floats, which are much slower to process. Flush them to zero
# before that happens; by then they are far too small to affect a weight.
_NEGLIGIBLE, _STEPS_PER_FLUSH = 1e-30, 32
_BOUNDARY_SAMPLE_ROWS = 512
_BATCHES_PER_DECOMPRESSION = 16
# With its larger default buffer, NumPy copies operands that are broadcast across rows before computing.
_BUFFER_VALUES = 128
_MONITORS = {"classification": ("loss", "auc"), "regression": ("loss",)}

# A block's (validation, training) matrices. The columns of each are the target, the features and the sample weight.
_TrainValidationPair = tuple[CompressedMatrix, CompressedMatrix]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for ``classification`` or ``regression``, with early stopping on validation ``loss`` or ``auc``."""

    task: str = "classification"
    monitor: str = "loss"
    validation_share: float = 0.2
    patience: int = 10
    max_epochs: int = 100
    # Rows per step in each block.
    batch_size: int = 128
    # Averaging over blocks increases the effective batch size, allowing a higher rate than a single worker would use.
    learning_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if self.monitor not in _MONITORS.get(self.task, ()):
            raise ValueError(
                f"Cannot monitor {self.monitor!r} for the task {self.task!r}."
            )

    def losses(
        self, outputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row log loss or squared error, and its derivative with respect to the output."""
        if self.task == "classification":
            return (
                np.logaddexp(0, outputs) - targets * outputs,
                sigmoid(outputs) - targets,
            )
        return np.square(outputs - targets), 2 * (outputs - targets)


@dataclass(frozen=True)
class EpochMetrics:
    """Mean losses for one epoch on the target's original scale, and the exact validation AUC if it is monitored."""

    number: int
    train_loss: float
    val_loss: float
    val_auc: float


@dataclass
class Network:
    """A network with the weights from its ``best_epoch`` and its full training ``history``."""

    architecture: Architecture
    training: TrainingConfig
    weights: Weights
    target_centre: float = 0.0
    target_scale: float = 1.0
    best_epoch: int = 0
    history: list[EpochMetrics] = field(default_factory=list)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability or target value for each row of a matrix."""
        outputs = self.architecture.output(self.weights, rows)
        if self.training.task == "classification":
            return sigmoid(outputs)
        return outputs * self.target_scale + self.target_centre

    @property
    def last_due_epoch(self) -> int:
        """The epoch after which training stops unless the monitored metric improves."""
        return min(self.best_epoch + self.training.patience, self.training.max_epochs)

    def record(self, metrics: EpochMetrics, weights: Weights) -> None:
        """Append an epoch to the history, and save its weights if it is the first or strictly improves on the best."""
        self.history.append(metrics)
        best = self.history[self.best_epoch - 1]
        improved = (
            metrics.val_auc > best.val_auc
            if self.training.monitor == "auc"
            else metrics.val_loss < best.val_loss
        )
        if improved or not self.best_epoch:
            self.best_epoch, self.weights = metrics.number, weights


@dataclass(frozen=True)
class _NetworkTrainer:
    """A network's training state. The rows of ``state`` are the flat weights and Adam's first and second moments."""

    architecture: Architecture
    training: TrainingConfig
    shapes: dict[tuple[int, str], tuple[int, ...]]
    state: np.ndarray
    steps: float = 0.0
    train_loss: float = math.nan

    @classmethod
    def start(cls, network: Network) -> _NetworkTrainer:
        flat_weights = np.concatenate(
            [values.ravel() for values in network.weights.values()]
        )
        shapes = {name: values.shape for name, values in network.weights.items()}
        return cls(
            network.architecture,
            network.training,
            shapes,
            np.vstack([flat_weights, np.zeros((2, len(flat_weights)))]),
        )

    def named(self, flat: np.ndarray) -> Weights:
        """Unflatten a vector into views with the names and shapes of the weights."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self.shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), parts)
        }

    def validate(self, rows: np.ndarray) -> tuple:
        """Return the total weighted loss and the total sample weight."""
        outputs = self.architecture.output(self.named(self.state[0]), rows[:, 1:-1])
        return (
            rows[:, -1] @ self.training.losses(outputs, rows[:, 0])[0],
            rows[:, -1].sum(),
        )

    def train(self, rows: np.ndarray, rng: np.random.Generator) -> tuple:
        """Train for one epoch on pre-shuffled rows and return ``(n_rows, state * n_rows, steps * n_rows, loss_sum)``."""
        return _train_blocks_vectorised(
            [self], [(compress_matrix(rows), np.arange(len(rows)), rng)]
        )[0][0]

    def averaged(
        self, n_rows: int, state_sum: np.ndarray, step_sum: float, loss_sum: float
    ) -> _NetworkTrainer:
        """Return the trainer for the next epoch by averaging the summed results of :meth:`train`."""
        return _NetworkTrainer(
            self.architecture,
            self.training,
            self.shapes,
            state_sum / n_rows,
            step_sum / n_rows,
            loss_sum / n_rows,
        )


class _StackedAdam:
    """One learner's run of Adam on each of several blocks. Every weight holds the blocks along a leading axis."""

    def __init__(self, trainer: _NetworkTrainer, n_blocks: int) -> None:
        self.learner = trainer
        self.steps = trainer.steps
        self.losses = np.zeros(n_blocks)
        sizes = [math.prod(shape) for shape in trainer.shapes.values()]
        self._borders = n_blocks * np.cumsum(sizes)[:-1]
        parts = np.split(
            trainer.state.astype(np.float32), self._borders // n_blocks, axis=1
        )
        self.state = np.hstack([np.tile(part, n_blocks) for part in parts])
        self._slope, self._change, self._root = np.zeros_like(self.state)
        self._weights, self._slopes = self._named(self.state[0]), self._named(
            self._slope
        )

    def _named(self, flat: np.ndarray) -> Weights:
        parts = zip(self.learner.shapes.items(), np.split(flat, self._borders))
        return {
            name: part.reshape(len(self.losses), *shape)
            for (name, shape), part in parts
        }

    def measure(
        self, block_idx: slice | int, batches: np.ndarray, dropout: list[np.ndarray]
    ) -> None:
        """Accumulate losses and store gradients for one block's batch or for a slice of blocks' stacked batches."""
        targets = batches[..., 0]
        row_weights = batches[..., -1]

        def loss_fn(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            row_losses, derivatives = self.learner.training.losses(outputs, targets)
            return (
                np.vecdot(row_weights, row_losses),
                row_weights * derivatives / batches.shape[-2],
            )

        weights = {name: values[block_idx] for name, values in self._weights.items()}
        loss_sum, gradient = self.learner.architecture.gradient(
            weights, batches[..., 1:-1], loss_fn, dropout
        )
        self.losses[block_idx] += loss_sum
        for name, values in gradient.items():
            self._slopes[name][block_idx] = values

    def step(self) -> None:
        """Apply one Adam update to all blocks using the stored gradients."""
        (flat_weights, first_moment, second_moment), (beta1, beta2) = (
            self.state,
            _ADAM_DECAYS,
        )
        grad = self._slope
        update = self._change
        denom = self._root
        self.steps += 1
        first_moment += np.multiply(
            np.subtract(grad, first_moment, out=update), 1 - beta1, out=update
        )
        np.multiply(grad, grad, out=update)
        second_moment += np.multiply(
            np.subtract(update, second_moment, out=update), 1 - beta2, out=update
        )
        step_size = (
            self.learner.training.learning_rate
            * math.sqrt(1 - beta2**self.steps)
            / (1 - beta1**self.steps)
        )
        np.add(np.sqrt(second_moment, out=denom), 1e-7, out=denom)
        flat_weights -= np.divide(
            np.multiply(first_moment, step_size, out=update), denom, out=update
        )

    def result(self, block_idx: int, n_rows: int) -> tuple:
        """Return the :meth:`_NetworkTrainer.train` result for a block that has just processed its last batch."""
        parts = np.split(self.state, self._borders, axis=1)
        state = np.hstack(
            [np.hsplit(part, len(self.losses))[block_idx] for part in parts],
            dtype=np.float64,
        )
        return (
            n_rows,
            state * n_rows,
            self.steps * n_rows,
            float(self.losses[block_idx]),
        )


def _batch_sizes(n_rows: int, max_size: int) -> list[int]:
    """Return the sizes of the fewest near-equal batches of at most ``max_size`` rows, largest first."""
    n_batches = math.ceil(n_rows / max_size)
    return [(n_rows + n_batches - 1 - i) // n_batches for i in range(n_batches)]


def _iter_minibatches(
    rows: CompressedMatrix, order: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    offsets = np.cumsum([0, *sizes])
    for first_batch in range(0, len(sizes), _BATCHES_PER_DECOMPRESSION):
        chunk_offsets = offsets[
            first_batch : first_batch + _BATCHES_PER_DECOMPRESSION + 1
        ]
        matrix = decompress_matrix(rows, order[chunk_offsets[0] : chunk_offsets[-1]])
        yield from (
            matrix[start:end]
            for start, end in pairwise((chunk_offsets - chunk_offsets[0]).tolist())
        )


def _train_blocks_vectorised(
    trainers: Sequence[_NetworkTrainer],
    blocks: Sequence[tuple[CompressedMatrix, np.ndarray, np.random.Generator]],
) -> list[list[tuple]]:
    """Return the :meth:`_NetworkTrainer.train` result for each block and trainer.

    Each block is a tuple of its rows, their order and the random generator used for dropout.
    """
    batch_sizes = [
        _batch_sizes(rows.n_rows, trainers[0].training.batch_size)
        for rows, _, _ in blocks
    ]
    # Only equal-sized batches can be stacked. Sorting the blocks makes them adjacent at nearly every step.
    block_order = sorted(range(len(blocks)), key=batch_sizes.__getitem__)
    batch_iters = [
        _iter_minibatches(*blocks[block_idx][:2], batch_sizes[block_idx])
        for block_idx in block_order
    ]
    optimisers = [_StackedAdam(trainer, len(blocks)) for trainer in trainers]
    # Networks that differ only in activation would sample identical dropout masks, so sample them once and share them.
    layouts = [
        Architecture(
            tuple(trainer.architecture.hidden), dropout=trainer.architecture.dropout
        )
        for trainer in trainers
    ]
    rngs = {
        layout: [deepcopy(blocks[block_idx][2]) for block_idx in block_order]
        for layout in layouts
    }
    results = [[optimiser.result(0, 0) for optimiser in optimisers]] * len(blocks)
    with np.errstate():
        np.setbufsize(_BUFFER_VALUES if len(blocks) > 2 else np.getbufsize())
        for step, batches in enumerate(zip_longest(*batch_iters, fillvalue=())):
            for optimiser in optimisers if step % _STEPS_PER_FLUSH == 0 else ():
                optimiser.state[np.abs(optimiser.state) < _NEGLIGIBLE] = 0
            for selector, stacked in _stack_batches(batches):
                dropouts = {
                    layout: layout.dropout_factors(stacked, block_rngs[selector])
                    for layout, block_rngs in rngs.items()
                }
                for optimiser, layout in zip(optimisers, layouts):
                    optimiser.measure(selector, stacked, dropouts[layout])
            for optimiser in optimisers:
                optimiser.step()
            for stack_idx, block_idx in enumerate(block_order):
                if len(batch_sizes[block_idx]) == step + 1:
                    results[block_idx] = [
                        optimiser.result(stack_idx, sum(batch_sizes[block_idx]))
                        for optimiser in optimisers
                    ]
    return results


def _stack_batches(
    batches: Sequence[np.ndarray],
) -> Iterator[tuple[slice | int, np.ndarray]]:
    """Yield ``(slice, stacked array)`` for each run of equal-sized non-empty batches, or ``(index, batch)`` for one."""
    end = 0
    for n_rows, run in groupby(batches, len):
        group = list(run)
        end += len(group)
        if n_rows:
            yield (
                (slice(end - len(group), end), np.array(group))
                if len(group) > 1
                else (end - 1, group[0])
            )


def _validation_aucs(
    blocks: CachedBlocks,
    n_rows: int,
    candidates: Sequence[tuple[Architecture, Weights]],
) -> list[float]:
    """Compute each candidate's exact AUC on the ``n_rows`` validation rows of :data:`_TrainValidationPair` blocks."""

    def score_candidates(rows: np.ndarray) -> np.ndarray:
        return np.round(
            [
                architecture.output(weights, rows[:, 1:-1])
                for architecture, weights in candidates
            ],
            SCORE_DIGITS,
        )

    def estimate_quantiles(pair: _TrainValidationPair) -> tuple:
        rows = decompress_matrix(
            pair[0], slice(None, None, pair[0].n_rows // _BOUNDARY_SAMPLE_ROWS + 1)
        )
        return (
            (np.quantile(score_candidates(rows), probabilities, axis=1).T, 1)
            if len(rows)
            else (0, 0)
        )

    # Blocks are random subsets of the rows, so averaging their approximate quantiles gives balanced score ranges.
    probabilities = np.linspace(0, 1, math.ceil(n_rows / SCORES_PER_RANGE) + 1)[1:-1]
    boundaries = (
        np.divide(*blocks.summarise(estimate_quantiles))
        if len(probabilities)
        else np.zeros((len(candidates), 0))
    )

    def count_scores(pair: _TrainValidationPair) -> Iterator[pa.RecordBatch]:
        rows = decompress_matrix(pair[0])
        for candidate_idx, scores in enumerate(score_candidates(rows)):
            yield count_scores_by_range(
                candidate_idx, scores, rows[:, 0] == 1, boundaries[candidate_idx]
            )

    auc_rows = compute_variant_aucs(
        blocks.transform(count_scores, from_arrow_schema(SCORE_COUNTS_SCHEMA))
    ).collect()
    return [math.nan if auc is None else auc for _, auc in sorted(auc_rows)]


def fit_networks(
    train: Examples,
    architectures: Sequence[Architecture],
    config: TrainingConfig,
    weight: Column | None = None,
) -> list[Network]:
    """Train several networks together on the same rows, holding out a seeded validation split for early stopping."""
    split = plan_split(
        train.rows,
        train.key,
        config.validation_share,
        config.seed,
        purpose="validation",
    )
    if not (split.n_train and split.n_test):
        raise ValueError(
            f"{train.n_rows} rows are too few to train and validate a net."
        )
    centre, scale = 0.0, 1.0
    if config.task == "regression":
        centre, stddev = train.rows.agg(
            F.avg(train.label), F.stddev_pop(train.label)
        ).first()
        scale = stddev or 1.0
    networks = [
        Network(
            architecture,
            config,
            architecture.initial_weights(
                len(train.names), np.random.default_rng(config.seed)
            ),
            centre,
            scale,
        )
        for architecture in architectures
    ]

    def split_block(block: np.ndarray) -> _TrainValidationPair:
        is_validation = block[:, -1] == 1
        rows = np.column_stack([(block[:, 0] - centre) / scale, block[:, 1:-1]])
        return compress_matrix(rows[is_validation]), compress_matrix(
            rows[~is_validation].astype(np.float32)
        )

    def run_epoch(
        bundle: Sequence[_TrainValidationPair],
        trainers: Sequence[_NetworkTrainer],
        epoch: int,
    ) -> Iterator[tuple]:
        shuffled_blocks = []
        for val_rows, train_rows in bundle:
            block_seed = [config.seed, epoch, val_rows.n_rows + train_rows.n_rows]
            order = np.random.default_rng(block_seed).permutation(train_rows.n_rows)
            shuffled_blocks.append(
                (train_rows, order, np.random.default_rng(block_seed))
            )
        for pair, train_results in zip(
            bundle, _train_blocks_vectorised(trainers, shuffled_blocks)
        ):
            val_rows = decompress_matrix(pair[0])
            yield tuple(
                (trainer.validate(val_rows), result)
                for trainer, result in zip(trainers, train_results)
            )

    active, pending_epochs = [
        (network, _NetworkTrainer.start(network)) for network in networks
    ], []
    with (
        train.blocks(
            F.lit(1.0) if weight is None else weight, split.is_test.cast("int")
        ) as row_blocks,
        row_blocks.bundled(split_block) as blocks,
    ):
        for epoch in range(config.max_epochs + 1):
            trainers = [trainer for _, trainer in active]
            results = blocks.summarise_together(
                lambda bundle, current=trainers, n=epoch: run_epoch(bundle, current, n)
            )
            for (network, trainer), (val_totals, _) in (
                zip(active, results) if epoch else ()
            ):
                metrics = EpochMetrics(
                    epoch,
                    trainer.train_loss * scale**2,
                    safe_divide(*val_totals) * scale**2,
                    math.nan,
                )
                pending_epochs.append(
                    (network, metrics, trainer.named(trainer.state[0]))
                )
            if any(epoch == network.last_due_epoch for network, _ in active):
                aucs = [math.nan] * len(pending_epochs)
                if config.monitor == "auc":
                    candidates = [
                        (network.architecture, weights)
                        for network, _, weights in pending_epochs
                    ]
                    aucs = _validation_aucs(blocks, split.n_test, candidates)
                for (network, metrics, weights), auc in zip(
                    pending_epochs, aucs, strict=True
                ):
                    network.record(replace(metrics, val_auc=auc), weights)
                pending_epochs = []
            active = [
                (network, trainer.averaged(*train_totals))
                for (network, trainer), (_, train_totals) in zip(active, results)
                if epoch < network.last_due_epoch
            ]
            if not active:
                break
    return networks
