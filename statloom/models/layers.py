"""Forward pass and backpropagation for a small feed-forward network on mini-batches.

Gradients can be computed for a stack of batches, each with its own weights along a leading axis. The result is
bitwise identical to processing the batches one at a time, but needs far fewer NumPy calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NORM_EPSILON = 1e-3
_NORM_MOMENTUM = 0.9
# Small enough for a layer's activations to fit in a CPU core's cache.
_MATMUL_CHUNK_ROWS = 256


def _relu(x: np.ndarray) -> np.ndarray:
    # NumPy uses SIMD instructions for the maximum with an array, but not with a scalar.
    return np.maximum(x, np.zeros((*x.shape[:-2], 1, x.shape[-1]), x.dtype), out=x)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


# Each entry is an in-place activation function and its derivative in terms of the output (None if it is always 1).
ACTIVATIONS = {
    "relu": (_relu, lambda out: (out > 0).astype(out.dtype)),
    "sigmoid": (_sigmoid, lambda out: out * (1 - out)),
    "linear": (lambda x: x, None),
}

Weights = dict[tuple[int, str], np.ndarray]


def _signals(like: np.ndarray, units: int) -> np.ndarray:
    """Allocate an activation buffer. Stacked batches are interleaved so sums over rows read long contiguous runs."""
    return np.empty((like.shape[-2], *like.shape[:-2], units), like.dtype).swapaxes(
        0, -2
    )


def _chunked_matmul(inputs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    if inputs.ndim == 2 or matrix.shape[-1] == 1:
        return inputs * matrix if matrix.shape[-2] == 1 else inputs @ matrix
    out = _signals(inputs, matrix.shape[-1])
    if matrix.shape[-2] != 1:
        return np.matmul(inputs, matrix, out=out)
    out[...] = inputs
    out *= matrix
    return out


def _broadcast_over_rows(vector: np.ndarray) -> np.ndarray:
    return vector if vector.ndim == 1 else vector[..., None, :]


@dataclass(frozen=True)
class Architecture:
    """Dense ``hidden`` layers, each followed by activation and optional batch norm and dropout, and one output unit."""

    hidden: Sequence[int] = ()
    activation: str = "relu"
    batch_norm: bool = False
    dropout: float = 0.0

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"Unknown activation {self.activation!r}; known are {list(ACTIVATIONS)}."
            )

    def initial_weights(self, n_inputs: int, rng: np.random.Generator) -> Weights:
        """Return Glorot-uniform initial weights (Glorot and Bengio 2010), keyed by layer and parameter name."""
        weights = {}
        widths = [n_inputs, *self.hidden, 1]
        for layer, shape in enumerate(zip(widths, widths[1:])):
            weights[layer, "matrix"] = rng.uniform(-1, 1, shape) * np.sqrt(
                6 / sum(shape)
            )
            weights[layer, "bias"] = np.zeros(shape[1])
            if self.batch_norm and layer < len(self.hidden):
                for name, value in (
                    ("gain", 1.0),
                    ("shift", 0.0),
                    ("mean", 0.0),
                    ("variance", 1.0),
                ):
                    weights[layer, name] = np.full(shape[1], value)
        return weights

    def output(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Return the raw network output, before any link function, using the running batch norm statistics."""
        starts = range(0, max(len(inputs), 1), _MATMUL_CHUNK_ROWS)
        return np.concatenate(
            [
                self._forward(weights, inputs[start : start + _MATMUL_CHUNK_ROWS])
                for start in starts
            ]
        )

    def _activated(
        self, weights: Weights, layer: int, inputs: np.ndarray
    ) -> np.ndarray:
        pre_activation = _chunked_matmul(inputs, weights[layer, "matrix"])
        pre_activation += _broadcast_over_rows(weights[layer, "bias"])
        return ACTIVATIONS[self.activation][0](pre_activation)

    def _forward(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        for layer in range(len(self.hidden)):
            inputs = self._activated(weights, layer, inputs)
            if self.batch_norm:
                inputs -= weights[layer, "mean"]
                inputs *= weights[layer, "gain"] / np.sqrt(
                    weights[layer, "variance"] + _NORM_EPSILON
                )
                inputs += weights[layer, "shift"]
        return (
            inputs @ weights[len(self.hidden), "matrix"]
            + weights[len(self.hidden), "bias"]
        )[:, 0]

    def dropout_factors(
        self,
        inputs: np.ndarray,
        rngs: np.random.Generator | Sequence[np.random.Generator],
    ) -> list[np.ndarray]:
        """Return a scaled dropout mask per hidden layer, if dropout is enabled. Each batch uses its own generator."""
        masks = []
        for units in self.hidden if self.dropout else ():
            mask = _signals(inputs, units)
            for batch_mask, rng in (
                zip(mask, rngs, strict=True) if mask.ndim > 2 else [(mask, rngs)]
            ):
                batch_mask[...] = (
                    rng.random(batch_mask.shape, np.float32) >= self.dropout
                )
            mask *= 1 / inputs.dtype.type(1 - self.dropout)
            masks.append(mask)
        return masks

    def gradient(
        self,
        weights: Weights,
        inputs: np.ndarray,
        loss_fn,
        dropout: np.random.Generator | list[np.ndarray],
    ) -> tuple[float | np.ndarray, Weights]:
        """Return a batch's training loss and gradient, updating the running batch norm statistics in place.

        ``loss_fn`` maps the outputs to the summed loss and its derivative with respect to each output. ``dropout`` is
        either the masks from :meth:`dropout_factors` or, for a single batch, a generator to sample them from.
        """
        _, derivative = ACTIVATIONS[self.activation]
        masks = (
            dropout
            if isinstance(dropout, list)
            else self.dropout_factors(inputs, dropout)
        )
        output_layer = len(self.hidden)
        n_rows = inputs.shape[-2]
        forward_cache = []
        for layer in range(output_layer):
            outputs = activations = self._activated(weights, layer, inputs)
            normalised = stddev = None
            if self.batch_norm:
                mean = activations.sum(axis=-2) / n_rows
                normalised = activations - _broadcast_over_rows(mean)
                outputs = normalised * normalised
                variance = outputs.sum(axis=-2) / n_rows
                stddev = np.sqrt(variance + _NORM_EPSILON)
                normalised /= _broadcast_over_rows(stddev)
                np.multiply(
                    normalised,
                    _broadcast_over_rows(weights[layer, "gain"]),
                    out=outputs,
                )
                outputs += _broadcast_over_rows(weights[layer, "shift"])
                for name, batch_stat in (("mean", mean), ("variance", variance)):
                    weights[layer, name] += (1 - _NORM_MOMENTUM) * (
                        batch_stat - weights[layer, name]
                    )
            forward_cache.append((inputs, activations, normalised, stddev))
            if self.dropout:
                outputs = np.multiply(
                    outputs, masks[layer], out=outputs if self.batch_norm else None
                )
            inputs = outputs

        total_loss, output_grad = loss_fn(
            (inputs @ weights[output_layer, "matrix"])[..., 0]
            + weights[output_layer, "bias"]
        )
        delta = output_grad[..., None]
        gradient = {
            (output_layer, "matrix"): inputs.mT @ delta,
            (output_layer, "bias"): delta.sum(axis=-2),
        }
        for layer in reversed(range(output_layer)):
            inputs, activations, normalised, stddev = forward_cache.pop()
            delta = _chunked_matmul(delta, weights[layer + 1, "matrix"].mT)
            if self.dropout:
                delta *= masks[layer]
            if self.batch_norm:
                gain_grad = (delta * normalised).sum(axis=-2)
                shift_grad = delta.sum(axis=-2)
                gradient[layer, "gain"], gradient[layer, "shift"] = (
                    gain_grad,
                    shift_grad,
                )
                normalised *= _broadcast_over_rows(gain_grad)
                normalised += _broadcast_over_rows(shift_grad)
                normalised /= n_rows
                delta -= normalised
                delta *= _broadcast_over_rows(weights[layer, "gain"] / stddev)
            if derivative:
                delta *= derivative(activations)
            gradient[layer, "matrix"], gradient[layer, "bias"] = (
                inputs.mT @ delta,
                delta.sum(axis=-2),
            )
        return total_loss, gradient
