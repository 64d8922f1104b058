"""A bidirectional LSTM with a linear-chain CRF output layer (Huang, Xu and Yu, 2015) for tagging symbol windows.

Arrays are time-major with the batch (window) axis last, and both directions are computed in one matrix
multiplication, so each NumPy call operates on long contiguous rows.
"""

from __future__ import annotations

import numpy as np

from cinelake.llm.training import Weights


def init_weights(
    n_symbols: int,
    n_tags: int,
    hidden_dim: int,
    embedding_dim: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise the model weights.

    For each direction, ``gates`` maps [hidden state, symbol embedding, 1] to the input, forget and output gates and
    the candidate cell state.
    """
    gates = rng.normal(
        0,
        (hidden_dim + embedding_dim) ** -0.5,
        (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1),
    )
    gates[:, hidden_dim : 2 * hidden_dim, -1] = 1.0
    weights = {
        "embedding": rng.normal(0, 1, (embedding_dim, n_symbols)),
        "gates": gates,
        "emission": rng.normal(0, hidden_dim**-0.5, (2, n_tags, hidden_dim)),
        "transition": np.eye(n_tags),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _emissions(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute emission scores with shape (n_steps, n_tags, n_windows).

    If ``cache`` is given, append each step's activations to it for backpropagation.
    """
    (n_steps, n_windows), (_, n_tags, hidden_dim) = (
        symbols.shape,
        weights["emission"].shape,
    )
    dtype = weights["gates"].dtype
    inputs = np.zeros((2, weights["gates"].shape[2], n_windows), dtype)
    inputs[:, -1] = 1
    hidden = inputs[:, :hidden_dim]
    cell = np.zeros((2, hidden_dim, n_windows), dtype)
    gates = np.empty((2, 4 * hidden_dim, n_windows), dtype)
    sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        :, : 3 * hidden_dim
    ], np.split(gates, 4, axis=1)
    emissions = np.zeros((n_steps, n_tags, n_windows), dtype)
    for step in range(n_steps):
        for direction, position in enumerate((step, -1 - step)):
            weights["embedding"].take(
                symbols[position],
                axis=1,
                out=inputs[direction, hidden_dim:-1],
                mode="clip",
            )
        step_inputs = (inputs.copy(), cell.copy()) if cache is not None else ()
        np.tanh(np.matmul(weights["gates"], inputs, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= forget_gate
        cell += input_gate * candidate
        cell_tanh = np.tanh(cell)
        np.multiply(output_gate, cell_tanh, out=hidden)
        forward, backward = weights["emission"] @ hidden
        emissions[step] += forward
        emissions[-1 - step] += backward
        if cache is not None:
            cache.append((*step_inputs, gates.copy(), cell_tanh))
    return emissions


def viterbi(emissions: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequences with shape (n_steps, n_windows).

    ``transition[a, b]`` is the score for a transition from tag ``a`` to tag ``b``.
    """
    path_scores = emissions.copy()
    for step in range(1, len(path_scores)):
        path_scores[step] += (
            path_scores[step - 1][:, None] + transition[:, :, None]
        ).max(axis=0)
    tags = np.empty((len(path_scores), path_scores.shape[2]), np.uint8)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for step in range(len(path_scores) - 2, -1, -1):
        tags[step] = (
            path_scores[step] + transition.take(tags[step + 1], axis=1)
        ).argmax(axis=0)
    return tags


def decode(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    return viterbi(_emissions(weights, symbols), weights["transition"])


def _crf_loss(
    emissions: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood and its emission and transition gradients using forward-backward."""
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    potentials = np.exp(shifted)
    exp_transition = np.exp(transition)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty_like(potentials[:, :1])
    for step in range(len(forward)):
        if step:
            forward[step] *= exp_transition.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    potentials /= scales
    for step in range(len(forward) - 1, 0, -1):
        backward[step - 1] = exp_transition @ (potentials[step] * backward[step])

    def sum_transitions(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (source[:-1] @ target[1:].mT).sum(axis=0)

    one_hot_tags = (tags[:, None] == np.arange(len(transition))[:, None]).astype(
        emissions.dtype
    )
    transition_counts = sum_transitions(one_hot_tags, one_hot_tags)
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * shifted).sum()
        - (transition_counts * transition).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        exp_transition * sum_transitions(forward, potentials * backward)
        - transition_counts,
    )


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of the tags, summed over windows, and its gradient for every weight."""
    cache = []
    loss, d_emissions, d_transition = _crf_loss(
        _emissions(weights, symbols, cache), weights["transition"], tags
    )
    inputs, prev_cells, gates, cell_tanh = map(np.stack, zip(*cache))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    hidden_dim = cell_tanh.shape[2]

    d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_outputs = weights["emission"].mT @ d_emissions
    gate_operands = (
        (input_gate, candidate),
        (forget_gate, prev_cells),
        (output_gate, cell_tanh),
    )
    sigmoid_derivatives = [
        2 * gate * (1 - gate) * operand for gate, operand in gate_operands
    ]
    d_gates = np.concatenate(
        [*sigmoid_derivatives, input_gate * (1 - candidate**2)], axis=2
    )
    d_hidden_d_cell = output_gate * (1 - cell_tanh**2)
    d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
    d_cell = np.zeros_like(cell_tanh[0])
    for step in reversed(range(len(inputs))):
        d_hidden = d_outputs[step] + d_inputs[step + 1, :, :hidden_dim]
        d_cell += d_hidden * d_hidden_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        np.matmul(weights["gates"].mT, d_gates[step], out=d_inputs[step])
        d_cell *= forget_gate[step]

    symbol_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    d_embeddings = np.moveaxis(d_inputs[:-1, :, hidden_dim:-1], 2, 0)
    return loss, {
        "embedding": np.stack(
            [
                np.bincount(symbol_ids, row.ravel(), weights["embedding"].shape[1])
                for row in d_embeddings
            ]
        ),
        "gates": (d_gates @ inputs.mT).sum(axis=0),
        "emission": (d_emissions @ (output_gate * cell_tanh).mT).sum(axis=0),
        "transition": d_transition,
    }
