"""Newton's method for linear classifiers. Each step is one pass, shared by all the problems solved together.

With tens of features it reaches the exact optimum in under ten passes and yields the curvature that standard errors
need. MLlib has no squared hinge loss, and fits one model at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from statloom.models.moments import pseudo_inverse
from statloom.plans.passes import CachedBlocks

MAX_PASSES = 100
_RELATIVE_TOLERANCE = 1e-14

logger = logging.getLogger(__name__)

# From margins and targets to each row's loss and its first and second derivative in the margin.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def log_loss(
    margin: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The negative log-likelihood of targets between 0 and 1."""
    probability = sigmoid(margin)
    return (
        np.logaddexp(0, margin) - target * margin,
        probability - target,
        probability * (1 - probability),
    )


def squared_hinge(
    margin: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The squared shortfall from a margin of 1 on the side of the 0/1 target."""
    side = 2 * target - 1
    shortfall = np.maximum(1 - side * margin, 0)
    return shortfall**2, -2 * side * shortfall, 2.0 * (shortfall > 0)


@dataclass(frozen=True)
class Problem:
    """Minimise a summed loss plus half the squared parameters, each times its ``penalty``; the intercept is first.

    ``extract`` takes the problem's inputs and targets from a block.
    """

    extract: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    loss: Loss
    penalty: np.ndarray

    def derivatives(
        self, block: np.ndarray, parameters: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """One block's part of the unpenalised loss, its gradient and its curvature."""
        inputs, targets = self.extract(block)
        design = np.column_stack([np.ones(len(inputs)), inputs])
        losses, slopes, bends = self.loss(design @ parameters, targets)
        weighted = design * np.sqrt(bends)[:, None]
        return losses.sum(), slopes @ design, weighted.T @ weighted


@dataclass
class Solution:
    """The best parameters so far, with the objective and its curvature there."""

    parameters: np.ndarray
    step: np.ndarray
    curvature: np.ndarray
    objective: float = np.inf
    converged: bool = False

    def advance(
        self,
        penalty: np.ndarray,
        loss: float,
        gradient: np.ndarray,
        curvature: np.ndarray,
    ) -> None:
        """Take the pending step if the objective at its end is no worse, and otherwise halve it."""
        trial = self.parameters + self.step
        objective = loss + penalty @ trial**2 / 2
        if not objective <= self.objective * (1 + 1e-12):
            self.step = self.step / 2
            return
        gradient = gradient + penalty * trial
        self.parameters, self.objective, self.curvature = (
            trial,
            objective,
            curvature + np.diag(penalty),
        )
        self.step = -pseudo_inverse(self.curvature, 1e-14)[0] @ gradient
        if -gradient @ self.step <= _RELATIVE_TOLERANCE * max(objective, 1e4):
            self.parameters, self.converged = trial + self.step, True


def minimise(blocks: CachedBlocks, problems: Sequence[Problem]) -> list[Solution]:
    """Solve several problems on the same rows."""
    sizes = [len(problem.penalty) for problem in problems]
    solutions = [
        Solution(np.zeros(size), np.zeros(size), np.zeros((size, size)))
        for size in sizes
    ]
    for _ in range(MAX_PASSES):
        pending = [
            (problem, solution)
            for problem, solution in zip(problems, solutions)
            if not solution.converged
        ]
        if not pending:
            return solutions
        trials = [
            (problem, solution.parameters + solution.step)
            for problem, solution in pending
        ]
        found = blocks.summarise(
            lambda block, trials=trials: tuple(
                p.derivatives(block, at) for p, at in trials
            )
        )
        if found is None:
            return solutions
        for (problem, solution), derivatives in zip(pending, found):
            solution.advance(problem.penalty, *derivatives)
    logger.warning(
        "Newton's method stopped after %d passes without converging.", MAX_PASSES
    )
    return solutions
