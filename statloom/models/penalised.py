"""Ridge and lasso regression on standardised predictors, with an unpenalised intercept.

Penalties apply to coefficients on the standardised scale. The returned models take predictors in their original
units; multiply their coefficients by ``scale`` to compare them.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame

from statloom.models.linear import LinearModel, model_from_coefficients
from statloom.models.moments import Moments
from statloom.plans.passes import summarise_rows

MAX_SWEEPS = 10_000


class PenalisedRegression:
    """Ridge and lasso solver. By default, predictors are scaled by their standard deviations in the training moments."""

    def __init__(
        self,
        train: Moments,
        predictors: Sequence[str],
        target: str,
        scale: np.ndarray | None = None,
    ) -> None:
        self.predictors = tuple(predictors)
        self.target = target
        self.train = train.select([*predictors, target])
        self.scale = self.train.scale[:-1] if scale is None else scale
        self._gram = self.train.scatter[:-1, :-1] / np.outer(self.scale, self.scale)
        self._with_target = self.train.scatter[:-1, -1] / self.scale

    def ridge(self, alpha: float) -> LinearModel:
        """Fit a ridge model, minimising the sum of squared errors plus ``alpha`` times the squared L2 norm."""
        coefs = np.linalg.solve(
            self._gram + alpha * np.eye(len(self._gram)), self._with_target
        )
        return model_from_coefficients(self.train, coefs / self.scale)

    def ridge_leave_one_out(
        self, train_df: DataFrame, alphas: Sequence[float]
    ) -> np.ndarray:
        """Compute the sum of squared leave-one-out errors for each penalty in a single pass over ``train_df``.

        A row's leave-one-out residual is its residual divided by one minus its leverage, so no refitting is needed.
        """
        n = self.train.n
        means = self.train.mean
        scale = self.scale
        if n < 2:
            return np.zeros(len(alphas))
        eigenvalues, eigenvectors = np.linalg.eigh(self._gram)
        shrinkage = 1 / (np.maximum(eigenvalues, 0)[:, None] + np.asarray(alphas))
        rotated_coefs = (eigenvectors.T @ self._with_target)[:, None] * shrinkage

        def sum_squared_errors(block: np.ndarray) -> np.ndarray:
            centred = block - means
            rotated = centred[:, :-1] / scale @ eigenvectors
            residuals = centred[:, -1:] - rotated @ rotated_coefs
            return np.square(
                residuals / (1 - 1 / n - np.square(rotated) @ shrinkage)
            ).sum(axis=0)

        return summarise_rows(train_df.select(*self.train.names), sum_squared_errors)

    def lasso_path(self, alphas: Sequence[float]) -> list[LinearModel]:
        """Fit a lasso model for each ``alpha``, minimising half the MSE plus ``alpha`` times the L1 norm."""
        n = max(self.train.n, 1)
        coefs_by_alpha = {}
        coefs = np.zeros(len(self.predictors))
        for alpha in sorted(alphas, reverse=True):
            coefs = coefs_by_alpha[alpha] = _solve_lasso(
                self._gram / n, self._with_target / n, alpha, coefs
            )
        return [
            model_from_coefficients(self.train, coefs_by_alpha[alpha] / self.scale)
            for alpha in alphas
        ]

    def lasso_cross_validation(
        self, folds: Sequence[Moments], alphas: Sequence[float]
    ) -> np.ndarray:
        """Compute the validation MSE for each penalty, averaged over ``folds``, which partition the training rows."""
        folds = [fold for fold in folds if fold.n]
        if len(folds) < 2:
            return np.zeros(len(alphas))
        errors = []
        for val_fold in folds:
            train_moments = reduce(
                add, (fold for fold in folds if fold is not val_fold)
            )
            path = PenalisedRegression(
                train_moments, self.predictors, self.target, self.scale
            ).lasso_path(alphas)
            errors.append(
                [
                    model.squared_error(val_fold, self.target) / val_fold.n
                    for model in path
                ]
            )
        return np.mean(errors, axis=0)


def _solve_lasso(
    gram: np.ndarray, xty: np.ndarray, alpha: float, initial_coefs: np.ndarray
) -> np.ndarray:
    """Solve the lasso, using coordinate descent to find the active set and a linear solve for exact coefficients."""
    tolerance = 1e-11 * max(np.abs(xty).max(initial=0), alpha)

    def is_optimal(solution: np.ndarray) -> bool:
        residual_cov = xty - gram @ solution
        kkt_violation = np.where(
            solution == 0,
            np.abs(residual_cov) - alpha,
            np.abs(residual_cov - alpha * np.sign(solution)),
        )
        return kkt_violation.max(initial=0) <= tolerance

    coefs = initial_coefs.copy()
    for _ in range(MAX_SWEEPS):
        coefs = _active_set_step(gram, xty, alpha, coefs)
        if is_optimal(coefs):
            return coefs
        for j in np.flatnonzero(np.diag(gram)):
            partial_cov = xty[j] - gram[j] @ coefs + gram[j, j] * coefs[j]
            coefs[j] = (partial_cov - np.clip(partial_cov, -alpha, alpha)) / gram[j, j]
    warnings.warn(
        f"The lasso did not converge in {MAX_SWEEPS} sweeps at the penalty {alpha}.",
        stacklevel=2,
    )
    return coefs


def _active_set_step(
    gram: np.ndarray, xty: np.ndarray, alpha: float, coefs: np.ndarray
) -> np.ndarray:
    """Step towards the optimum for the current signs, removing coefficients from the active set as they reach 0."""
    while (active := np.flatnonzero(coefs)).size:
        neg_gradient = (
            xty[active] - gram[active] @ coefs - alpha * np.sign(coefs[active])
        )
        # With collinear predictors, the tiny ridge term turns a flat direction into a large step that drops one of them.
        step = np.linalg.solve(
            gram[np.ix_(active, active)] + 1e-13 * np.eye(len(active)), neg_gradient
        )
        is_shrinking = step * coefs[active] < 0
        step_limits = np.divide(
            -coefs[active], step, out=np.full(len(active), np.inf), where=is_shrinking
        )
        coefs[active] += min(step_limits.min(), 1.0) * step
        if step_limits.min() > 1:
            break
        coefs[active[step_limits.argmin()]] = 0.0
    return coefs
