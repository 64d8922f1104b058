"""Single-layer causal self-attention that predicts the next token's class at each position in a window.

Attention uses a learned relative position bias, so it is independent of absolute position. Queries, keys
and hidden units pass through tanh, which bounds all logits, so softmax can skip max subtraction.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.introspect import opt_func_info

from cinelake.llm.training import Weights


def init_weights(
    n_inputs: int, n_classes: int, context: int, width: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "embedding": rng.normal(0, 0.3, (n_inputs, width)),
        "projections": rng.normal(0, width**-0.5, (3, width, width)),
        "distance": -np.log1p(np.abs(np.arange(context) - 1)),
        "hidden": rng.normal(0, width**-0.5, (width, 2 * width)),
        "output": rng.normal(0, 0.02, (2 * width, n_classes)),
        "output_bias": np.zeros(n_classes),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping the dimension. For short rows, matmul is faster than ``sum``."""
    *leading_dims, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *leading_dims, 1
    )


def _relative_positions(context: int) -> np.ndarray:
    """Return the matrix of query positions (rows) minus key positions (columns)."""
    return np.subtract.outer(np.arange(context), np.arange(context))


def _causal_mask(weights: Weights, distances: np.ndarray) -> np.ndarray:
    """Return the multiplicative attention mask: the exponentiated position bias, or 0 for future tokens."""
    return np.exp(weights["distance"]).take(distances) * (distances >= 0)


class _Activations:
    """The fastest exp and tanh implementations for the current CPU; ``power(x * scale)`` equals ``exp(x)``.

    Where NumPy has no SIMD kernel for ``exp2``, both ``exp2`` and ``tanh`` are far slower than ``exp``.
    """

    def __init__(self) -> None:
        loops = opt_func_info("^exp2$", "float32").get("exp2", {})
        has_simd = any(
            not loop["current"].startswith("baseline") for loop in loops.values()
        )
        self.power, self.scale = (
            (np.exp2, 1 / math.log(2)) if has_simd else (np.exp, 1.0)
        )

    def tanh_layer(self, inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if self.power is np.exp2:
            outputs = inputs @ weights
            return np.tanh(outputs, out=outputs)
        outputs = inputs @ (-2 * weights)
        with np.errstate(over="ignore"):
            np.exp(outputs, out=outputs)
        outputs += 1
        return np.subtract(np.divide(2, outputs, out=outputs), 1, out=outputs)


class Predictor:
    """Forward pass that uses precomputed per-token query, key and value lookup tables."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.activations = _Activations()
        queries, self.keys, self.values = np.tanh(
            weights["embedding"] @ weights["projections"]
        )
        self.queries, self.output = (
            queries * self.activations.scale,
            weights["output"] * self.activations.scale,
        )
        self.mask = _causal_mask(weights, _relative_positions(len(weights["distance"])))
        self.class_factors = np.exp(weights["output_bias"])

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target class. Targets align with each window's last positions."""
        (n_windows, n_scored), context = targets.shape, inputs.shape[1]
        query_tokens = inputs[:, -n_scored:]
        attention = (
            self.queries.take(query_tokens, axis=0)
            @ self.keys.take(inputs, axis=0).mT.copy()
        )
        self.activations.power(attention, out=attention)
        attention *= self.mask[-n_scored:]
        attention_sums = attention.reshape(-1, context) @ np.ones(
            context, attention.dtype
        )
        residual = (attention @ self.values.take(inputs, axis=0)).reshape(
            len(attention_sums), -1
        )
        residual /= attention_sums[:, None]
        residual += self.weights["embedding"].take(query_tokens.ravel(), axis=0)
        exp_logits = (
            self.activations.tanh_layer(residual, self.weights["hidden"]) @ self.output
        )
        self.activations.power(exp_logits, out=exp_logits)
        target_exp = exp_logits.take(
            np.arange(0, exp_logits.size, exp_logits.shape[1]) + targets.ravel()
        )
        target_exp *= self.class_factors.take(targets.ravel())
        return np.log(target_exp / (exp_logits @ self.class_factors)).reshape(
            n_windows, -1
        )


def _tanh_backward_inplace(gradient: np.ndarray, activations: np.ndarray) -> None:
    """Backpropagate a gradient through tanh in place. Overwrites ``activations``."""
    np.square(activations, out=activations)
    gradient *= np.subtract(1, activations, out=activations)


class Backpropagation:
    """Compute the loss and gradients for successive batches while an optimiser updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.activations = _Activations()
        self.distances = _relative_positions(len(weights["distance"]))
        # Scatter-add cost is per element, so view adjacent floats as one complex number to add two at a time.
        embedding = weights["embedding"]
        self.cell_type = (
            embedding.dtype
            if embedding.shape[1] % 2
            else np.result_type(embedding, np.complex64)
        )
        self.cells = np.arange(embedding.nbytes // self.cell_type.itemsize).reshape(
            len(embedding), -1
        )

    def _distinct(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique input IDs in ascending order and the inverse indices, without sorting."""
        seen = np.zeros(len(self.cells), bool)
        id_to_index = np.empty(len(self.cells), np.intp)
        seen.put(inputs, True)
        (unique_ids,) = seen.nonzero()
        id_to_index[unique_ids] = np.arange(len(unique_ids))
        return unique_ids, id_to_index.take(inputs.ravel())

    def run(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray, Weights]:
        """Return the mean cross-entropy, unique input IDs and gradients. The embedding gradient covers only those IDs.

        The exponentiated logits are the largest array, so they are never normalised into probabilities.
        The per-class and per-position scale factors are applied to the smaller matmul operands instead.
        """
        weights = self.weights
        activations = self.activations
        (n_windows, context), width = inputs.shape, weights["embedding"].shape[1]
        unique_ids, inverse = self._distinct(inputs)
        unique_embeddings = weights["embedding"].take(unique_ids, axis=0)
        embedded = unique_embeddings.take(inverse, axis=0)
        qkv = activations.tanh_layer(unique_embeddings, weights["projections"]).take(
            inverse, axis=1
        )
        queries, keys, values = qkv.reshape(3, -1, context, width)
        attention = queries @ keys.mT
        np.exp(attention, out=attention)
        attention *= _causal_mask(weights, self.distances)
        attention *= 1 / _sum_last_axis(attention)
        attention_out = attention @ values
        residual = attention_out.reshape(-1, width) + embedded
        hidden = activations.tanh_layer(residual, weights["hidden"])
        exp_logits = hidden.reshape(n_windows, context, -1) @ (
            weights["output"] * activations.scale
        )
        exp_logits = activations.power(exp_logits, out=exp_logits).reshape(
            len(hidden), -1
        )
        class_factors = np.exp(weights["output_bias"])
        target_indices = (
            np.arange(0, exp_logits.size, exp_logits.shape[1]) + targets.ravel()
        )
        sum_exp = exp_logits @ class_factors
        target_exp = exp_logits.take(target_indices)
        scaled_sum_exp = sum_exp / class_factors.take(targets.ravel())
        loss = np.log(scaled_sum_exp / target_exp).sum() / targets.size

        exp_logits.put(target_indices, target_exp - scaled_sum_exp)
        position_factors = 1 / (sum_exp * targets.size)
        hidden_factors = position_factors.repeat(hidden.shape[1]).reshape(hidden.shape)
        gradients = {
            "output": (hidden * hidden_factors).T @ exp_logits * class_factors,
            "output_bias": position_factors @ exp_logits * class_factors,
        }
        output_weights_t = np.ascontiguousarray((weights["output"] * class_factors).T)
        grad_hidden = (
            exp_logits.reshape(n_windows, context, -1) @ output_weights_t
        ).reshape(hidden.shape)
        _tanh_backward_inplace(grad_hidden, hidden)
        grad_hidden *= hidden_factors
        # Free these now so later allocations can reuse the memory while it is still in the CPU cache.
        del exp_logits, hidden, hidden_factors
        gradients["hidden"] = residual.T @ grad_hidden
        grad_residual = np.matmul(
            grad_hidden, weights["hidden"].T.copy(), out=residual
        ).reshape(attention_out.shape)
        grad_scores = grad_residual @ values.mT
        grad_scores -= _sum_last_axis(
            np.multiply(grad_residual, attention_out, out=attention_out)
        )
        grad_scores *= attention
        gradients["distance"] = np.bincount(
            np.abs(self.distances).ravel(), grad_scores.sum(axis=0).ravel()
        )
        grad_qkv = np.empty_like(qkv)
        operand_pairs = (
            (grad_scores, keys),
            (grad_scores.mT, queries),
            (attention.mT, grad_residual),
        )
        for operands, gradient in zip(
            operand_pairs, grad_qkv.reshape(3, *attention_out.shape)
        ):
            np.matmul(*operands, out=gradient)
        _tanh_backward_inplace(grad_qkv, qkv)
        gradients["projections"] = embedded.T @ grad_qkv
        grad_embedded = grad_residual.reshape(-1, width)
        for contribution in np.matmul(
            grad_qkv, weights["projections"].mT.copy(), out=qkv
        ):
            grad_embedded += contribution
        gradients["embedding"] = np.zeros_like(unique_embeddings)
        sums, updates = (
            grad.ravel().view(self.cell_type)
            for grad in (gradients["embedding"], grad_embedded)
        )
        np.add.at(sums, self.cells.take(inverse, axis=0).ravel(), updates)
        return float(loss), unique_ids, gradients


def loss_and_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy for one target class per position, and dense gradients for all weights."""
    loss, unique_ids, gradients = Backpropagation(weights).run(inputs, targets)
    grad_embedding = np.zeros_like(weights["embedding"])
    grad_embedding[unique_ids] = gradients["embedding"]
    return loss, {**gradients, "embedding": grad_embedding}
