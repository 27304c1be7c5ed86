"""Binary linear classifiers for 0/1 labels: logit with inference, penalised logistic regression, SVM and perceptron.

Training data must have a unique ``key`` and no missing values. All models but the logit take a single array column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numeric import inverse_logit
from statloom.functions.probability import normal_two_sided, reported_p_value
from statloom.functions.values import double
from statloom.models.features import Examples
from statloom.models.linear import LinearModel, safe_divide
from statloom.models.moments import pseudo_inverse
from statloom.models.newton import (
    Loss,
    Problem,
    Solution,
    log_loss,
    minimise,
    sigmoid,
    squared_hinge,
)
from statloom.plans.passes import RowBlocks
from statloom.plans.placement import create_small_df


def _to_linear_model(names: Sequence[str], solution: Solution) -> LinearModel:
    return LinearModel(
        tuple(names), solution.parameters[1:], float(solution.parameters[0])
    )


def with_logistic_scores(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``margin``, ``probability`` and 0/1 ``predicted`` columns; all are null for rows with a missing input."""
    return df.withColumn("margin", model.margin()).withColumns(
        {
            "probability": inverse_logit("margin"),
            "predicted": (F.col("margin") >= 0).cast("int"),
        }
    )


@dataclass(frozen=True)
class Logit:
    """A maximum-likelihood logit model with the statistics needed for inference."""

    model: LinearModel
    covariance: np.ndarray
    n: int
    log_likelihood: float
    null_log_likelihood: float

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its Wald test, odds ratio, ``aic``, ``bic`` and McFadden's ``pseudo_r2``."""
        estimates = np.append(self.model.intercept, self.model.coefficients)
        rows = []
        for term, estimate, variance in zip(
            ("intercept", *self.model.names), estimates, np.diag(self.covariance)
        ):
            z = safe_divide(estimate, math.sqrt(variance))
            rows.append(
                (
                    term,
                    estimate,
                    math.sqrt(variance),
                    z,
                    reported_p_value(normal_two_sided(z)),
                )
            )
        deviance = -2 * self.log_likelihood
        schema = "term string, coefficient double, std_error double, z_value double, p_value double"
        return create_small_df(spark, rows, schema).withColumns(
            {
                "odds_ratio": F.exp("coefficient"),
                "aic": double(deviance + 2 * len(rows)),
                "bic": double(deviance + len(rows) * math.log(max(self.n, 1))),
                "pseudo_r2": double(
                    1 - safe_divide(-self.log_likelihood, -self.null_log_likelihood)
                ),
            }
        )


def fit_logits(
    train: DataFrame, key: str, label: str, designs: Mapping[str, Sequence[str]]
) -> dict[str, Logit]:
    """Fit one unpenalised logit per named predictor list, sharing data passes. An empty list gives the null model."""
    columns = list(
        dict.fromkeys(name for predictors in designs.values() for name in predictors)
    )

    def build_problem(predictors: Sequence[str]) -> Problem:
        indices = [1 + columns.index(name) for name in predictors]
        return Problem(
            lambda block: (block[:, indices], block[:, 0]),
            log_loss,
            np.zeros(1 + len(indices)),
        )

    with RowBlocks(train, key, [label, *columns]) as blocks:
        baseline, *solutions = minimise(
            blocks, [build_problem([]), *map(build_problem, designs.values())]
        )
    return {
        name: Logit(
            _to_linear_model(predictors, solution),
            pseudo_inverse(solution.curvature)[0],
            blocks.n_rows,
            -solution.objective if blocks.n_rows else math.nan,
            -baseline.objective,
        )
        for (name, predictors), solution in zip(designs.items(), solutions)
    }


def _fit_penalised(train: Examples, loss: Loss, penalty: np.ndarray) -> LinearModel:
    with train.blocks_in_place() as blocks:
        (solution,) = minimise(
            blocks, [Problem(lambda block: (block[:, 1:], block[:, 0]), loss, penalty)]
        )
    return _to_linear_model(train.names, solution)


def fit_logistic(train: Examples, penalty: float = 1.0) -> LinearModel:
    """Minimise the summed log loss plus ``penalty`` / 2 times the squared L2 norm, excluding the intercept."""
    return _fit_penalised(
        train, log_loss, np.append(0.0, np.full(len(train.names), penalty))
    )


def fit_svm(train: Examples, penalty: float = 1.0) -> LinearModel:
    """Minimise the summed squared hinge loss plus ``penalty`` / 2 times the squared L2 norm, intercept included."""
    return _fit_penalised(train, squared_hinge, np.full(1 + len(train.names), penalty))


@dataclass(frozen=True)
class CalibratedModel:
    """An ensemble that averages the sigmoid-transformed margins of several linear models."""

    members: tuple[LinearModel, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of a feature matrix."""
        coefficients = np.stack([member.coefficients for member in self.members])
        intercepts = np.array([[member.intercept] for member in self.members])
        return sigmoid(coefficients @ features.T + intercepts).mean(axis=0)


def fit_calibrated_svm(
    train: Examples, fold: Column, n_folds: int, penalty: float = 1.0
) -> CalibratedModel:
    """For each fold, fit an SVM on the other folds and calibrate its margins on the held-out fold (Platt 1999)."""
    fold_ids = range(1, n_folds + 1)

    def build_svm_problem(fold_id: int) -> Problem:
        def select_training_folds(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = block[block[:, -1] != fold_id]
            return rows[:, 1:-1], rows[:, 0]

        return Problem(
            select_training_folds, squared_hinge, np.full(1 + len(train.names), penalty)
        )

    def build_platt_problem(
        fold_id: int, svm: LinearModel, n_negative: int, n_positive: int
    ) -> Problem:
        def score_holdout_fold(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = block[block[:, -1] == fold_id]
            targets = np.where(
                rows[:, 0] == 1,
                (n_positive + 1) / (n_positive + 2),
                1 / (n_negative + 2),
            )
            return svm.predict(rows[:, 1:-1])[:, None], targets

        return Problem(score_holdout_fold, log_loss, np.zeros(2))

    def count_classes(block: np.ndarray) -> np.ndarray:
        return np.bincount(
            (2 * (block[:, -1] - 1) + block[:, 0]).astype(int), minlength=2 * n_folds
        ).reshape(n_folds, 2)

    with train.blocks_in_place(fold) as blocks:
        svms = [
            _to_linear_model(train.names, solution)
            for solution in minimise(blocks, list(map(build_svm_problem, fold_ids)))
        ]
        counts = blocks.summarise(count_classes)
        calibrators = minimise(
            blocks,
            [
                build_platt_problem(i, svm, *count)
                for i, svm, count in zip(fold_ids, svms, counts)
            ],
        )
    members = []
    for svm, calibrator, count in zip(svms, calibrators, counts):
        offset, slope = calibrator.parameters
        if count.any():
            members.append(
                LinearModel(
                    svm.names,
                    slope * svm.coefficients,
                    float(slope * svm.intercept + offset),
                )
            )
    return CalibratedModel(tuple(members))


def fit_perceptron(
    train: Examples,
    weight: Column,
    learning_rate: float = 0.01,
    max_epochs: int = 5_000,
    patience: int = 5,
    batch_size: int = 32,
    seed: int = 0,
) -> LinearModel:
    """Train on the weighted perceptron loss by iterative parameter mixing (McDonald, Hall and Mann 2010).

    In each epoch, every block runs perceptron updates from the shared parameters, and the iterates of all blocks are
    averaged. Training stops early after ``patience`` epochs without a lower weighted error and returns the best model.
    """

    def train_block(block: np.ndarray, initial_params: np.ndarray, epoch: int) -> tuple:
        block = block[np.random.default_rng([seed, epoch]).permutation(len(block))]
        signed_features = (2 * block[:, :1] - 1) * np.column_stack(
            [np.ones(len(block)), block[:, 1:-1]]
        )
        sample_weights = block[:, -1]
        params = initial_params.copy()
        params_sum = np.zeros_like(initial_params)
        batch_starts = range(0, len(block), batch_size)
        for start in batch_starts:
            batch = signed_features[start : start + batch_size]
            params += (
                learning_rate
                * (sample_weights[start : start + batch_size] * (batch @ params <= 0))
                @ batch
            )
            params_sum += params
        return (
            sample_weights @ (signed_features @ initial_params <= 0),
            params_sum,
            len(batch_starts),
        )

    best_params = params = np.zeros(1 + len(train.names))
    best_error, best_epoch = np.inf, 0
    with train.blocks(weight) as blocks:
        for epoch in range(max_epochs):
            error, params_sum, n_steps = blocks.summarise(
                lambda block, p=params, e=epoch: train_block(block, p, e)
            )
            if error < best_error:
                best_params, best_error, best_epoch = params, error, epoch
            elif epoch - best_epoch >= patience:
                break
            params = params_sum / n_steps
    return LinearModel(tuple(train.names), best_params[1:], float(best_params[0]))
