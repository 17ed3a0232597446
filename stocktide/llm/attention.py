"""A single-layer causal self-attention model in NumPy, with backpropagation.

A batch is a stack of windows of input symbols. The last positions of each window predict the class
of the next token; the earlier ones are context only. Each position attends to itself and to
earlier positions, with a learned bias per pair of positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import e, log2, prod
from typing import NamedTuple

import numpy as np

# Clip attention scores to this magnitude so their exponentials neither overflow nor underflow.
_MAX_SCORE = 30.0
# Used to convert to base 2, because exp2 is several times faster than exp.
_LOG2_E = log2(e)
# The output layer processes this many positions at a time so their logits stay in the CPU cache.
_OUTPUT_BLOCK_ROWS = 768


class _Activations(NamedTuple):
    """Intermediate results of the attention layer's forward pass.

    ``columns`` is ``inputs`` with each window transposed. ``queries`` are scaled for base-2 scores.
    """

    inputs: np.ndarray
    columns: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Model dimensions. Weights are passed as one flat array, which is easy to send and average."""

    context: int = 24
    stride: int = 16
    width: int = 16
    symbols: int = 2048
    classes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or self.width % 2:
            raise ValueError(
                "the stride must be from 1 to the context, and the width even"
            )

    def unpack(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return the model's parameter matrices as named views of a flat array."""
        return {
            name: weights[span].reshape(shape)
            for name, (span, shape) in self._layout.items()
        }

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights with which the model predicts the class priors."""
        size = max(span.stop for span, _ in self._layout.values())
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        params = self.unpack(weights)
        params["position"][:], params["output"][:] = 0, 0
        params["bias"][:] = np.log(np.maximum(class_priors, 1e-12))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of the target class at each prediction position."""
        params = self.unpack(weights)
        ratios = np.empty(len(targets), weights.dtype)
        for rows, odds, totals in _iter_class_odds(
            params, self._attend(params, windows).hidden
        ):
            np.divide(odds.take(self._cells(targets[rows])), totals, out=ratios[rows])
        return np.log(ratios) + params["bias"].take(targets)

    def gradient(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the cross-entropy loss, summed over non-padding targets."""
        params = self.unpack(weights)
        flat_grads = np.zeros_like(weights)
        grads = self.unpack(flat_grads)
        inputs, inputs_t, current, queries, attention, mixed, hidden = self._attend(
            params, windows
        )
        d_sum = self._through_output(params, grads, hidden, targets, loss_mask)
        d_sum *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads["value"][:] = mixed.T @ d_sum
        d_mixed = d_sum @ params["value"].T.copy()
        expected = _row_sums(d_mixed * mixed).reshape(-1, self.stride, 1)
        d_mixed = d_mixed.reshape(queries.shape)
        d_scores = d_mixed @ inputs_t
        d_scores -= expected
        d_scores *= attention
        grads["position"][:] = d_scores.sum(axis=0)

        d_queries = (d_scores @ inputs).reshape(current.shape)
        d_query_key = current.T @ d_queries
        grads["query"][:] = d_query_key @ params["key"]
        grads["key"][:] = d_query_key.T @ params["query"]

        d_inputs = attention.mT @ d_mixed
        d_inputs += d_scores.mT @ np.multiply(queries, 1 / _LOG2_E, out=queries)
        d_sum += d_queries @ (params["key"] @ params["query"].T)
        d_inputs[:, -self.stride :] += d_sum.reshape(queries.shape)
        # Scatter-add cost is per element, so view pairs of floats as complex numbers to halve it.
        pair_dtype = np.result_type(weights.dtype, np.complex64)
        indices = self._embedding_pairs.take(windows, axis=0).ravel()
        np.add.at(
            grads["embedding"].view(pair_dtype).ravel(),
            indices,
            d_inputs.view(pair_dtype).ravel(),
        )
        return flat_grads

    @cached_property
    def _embedding_pairs(self) -> np.ndarray:
        return np.arange(self.symbols * self.width // 2).reshape(self.symbols, -1)

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return np.tri(self.stride, self.context, self.context - self.stride, np.float32)

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return np.arange(_OUTPUT_BLOCK_ROWS) * self.classes

    @cached_property
    def _layout(self) -> dict[str, tuple[slice, tuple[int, ...]]]:
        shapes = {
            "embedding": (self.symbols, self.width),
            "query": (self.width, self.width),
            "key": (self.width, self.width),
            "value": (self.width, self.width),
            "position": (self.stride, self.context),
            "output": (self.width, self.classes),
            "bias": (self.classes,),
        }
        layout, start = {}, 0
        for name, shape in shapes.items():
            layout[name] = slice(start, start + prod(shape)), shape
            start += prod(shape)
        return layout

    def _attend(
        self, params: dict[str, np.ndarray], windows: np.ndarray
    ) -> _Activations:
        """Run the attention layer's forward pass.

        Key and value projections are linear, so apply them to the smaller query and output arrays.
        """
        inputs = params["embedding"].take(windows, axis=0)
        inputs_t = inputs.mT.copy()
        current = inputs[:, -self.stride :].reshape(-1, self.width)
        query_key = params["query"] @ params["key"].T * _LOG2_E
        queries = (current @ query_key).reshape(-1, self.stride, self.width)
        attention = queries @ inputs_t
        attention.clip(-_MAX_SCORE * _LOG2_E, _MAX_SCORE * _LOG2_E, out=attention)
        np.exp2(attention, out=attention)
        attention *= np.exp(params["position"]) * self._causal_mask
        attention *= 1 / _row_sums(attention.reshape(-1, self.context)).reshape(
            -1, self.stride, 1
        )
        mixed = (attention @ inputs).reshape(current.shape)
        hidden = mixed @ params["value"]
        hidden += current
        np.tanh(hidden, out=hidden)
        return _Activations(
            inputs, inputs_t, current, queries, attention, mixed, hidden
        )

    def _through_output(
        self,
        params: dict[str, np.ndarray],
        grads: dict[str, np.ndarray],
        hidden: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Write the output layer's gradients to ``grads`` and return the gradient of ``hidden``.

        The logit gradient is ``prior * odds / total``, minus 1 at the target. Both scale factors
        are applied to the small matrices on either side to avoid rescaling the large odds matrix.
        """
        priors = np.exp(params["bias"])
        d_hidden = np.empty_like(hidden)
        scaled_output_t = (params["output"] * priors).T.copy()
        target_priors = priors.take(targets)
        loss_weights = loss_mask.astype(hidden.dtype)
        for rows, odds, totals in _iter_class_odds(params, hidden):
            np.subtract.at(
                odds.ravel(), self._cells(targets[rows]), totals / target_priors[rows]
            )
            scales = loss_weights[rows] / totals
            scale_matrix = scales.repeat(self.width).reshape(-1, self.width)
            grads["output"] += (hidden[rows] * scale_matrix).T @ odds
            grads["bias"] += scales @ odds
            np.multiply(odds @ scaled_output_t, scale_matrix, out=d_hidden[rows])
        grads["output"] *= priors
        grads["bias"] *= priors
        return d_hidden

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return self._first_cells[: len(targets)] + targets


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the given weights in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step for the given gradient."""
        self._steps += 1
        # Without the epsilon, the moments of unused symbols decay into slow subnormal numbers.
        scaled_grad = 0.1 * gradient
        scaled_grad += 1e-13
        self._mean *= 0.9
        self._mean += scaled_grad
        self._square *= 0.99
        self._square += np.square(scaled_grad, out=scaled_grad)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        divisor = np.sqrt(self._square, out=scaled_grad)
        divisor += 1e-3
        divisor *= 1 / step_size
        self._weights -= np.divide(self._mean, divisor, out=divisor)


def _iter_class_odds(
    params: dict[str, np.ndarray], hidden: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each block's row slice, unnormalized probability-to-prior ratios and normalizers."""
    priors = np.exp(params["bias"])
    output_base2 = params["output"] * _LOG2_E
    for start in range(0, len(hidden), _OUTPUT_BLOCK_ROWS):
        rows = slice(start, start + _OUTPUT_BLOCK_ROWS)
        odds = hidden[rows] @ output_base2
        yield rows, np.exp2(odds, out=odds), odds @ priors


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix product, several times faster than ``sum`` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
