"""A bidirectional LSTM for sequence labelling, implemented in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickmood.llm.arrays import concat_ranges

_MATMUL_BATCH_ROWS = 8192
_DIRECTIONS = np.arange(2)[:, None]

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam hyperparameters. The learning rate decays linearly to 0."""

    embedding: int = 32
    hidden: int = 16
    epochs: int = 8
    pages_per_step: int = 48
    learning_rate: float = 0.02
    weight_decay: float = 0.2
    seed: int = 0


def predict(weights: Weights, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a logit for each row of byte-valued ``vectors``, grouped into sequences by ``lengths``."""
    embedded = _embed(weights, vectors)
    return (
        _concat_context(embedded, _run_recurrent_layer(weights, embedded, lengths))
        @ weights["output"]
        + weights["output_bias"]
    )


def fit(
    vectors: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> Weights:
    """Train weights to minimise cross-entropy loss, batching sequences of similar length together."""
    rng = np.random.default_rng(config.seed)
    weights = initialize_weights(vectors.shape[1], config, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    starts = np.cumsum(lengths) - lengths
    nonempty = np.flatnonzero(lengths)
    n_batches = -(-len(nonempty) // config.pages_per_step)
    step = 0
    for _ in range(config.epochs if n_batches else 0):
        batches = np.array_split(
            nonempty[np.argsort(lengths[nonempty] * rng.uniform(1, 2, len(nonempty)))],
            n_batches,
        )
        for batch in (batches[i] for i in rng.permutation(n_batches)):
            rows = concat_ranges(starts[batch], lengths[batch])
            lr = config.learning_rate * (1 - step / (config.epochs * n_batches))
            step = step + 1
            for name, grad in compute_gradients(
                weights, vectors[rows], lengths[batch], labels[rows]
            ).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                weights[name] -= lr * (update + config.weight_decay * weights[name])
    return weights


def initialize_weights(
    n_inputs: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    """Return small random weights. Gate parameters have a leading axis for the two directions."""
    shapes = {
        "embedding": (n_inputs, config.embedding),
        "embedding_bias": (config.embedding,),
        "gates": (2, config.embedding + config.hidden, 4 * config.hidden),
        "gate_bias": (2, 1, 4 * config.hidden),
        "output": (config.embedding + 2 * config.hidden,),
        "output_bias": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def compute_gradients(
    weights: Weights, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    embedded, tape = _embed(weights, vectors), []
    context = _concat_context(
        embedded, _run_recurrent_layer(weights, embedded, lengths, tape)
    )
    d_logits = (
        _sigmoid(context @ weights["output"] + weights["output_bias"]) - labels
    ) / len(labels)
    embed_dim = embedded.shape[1]
    hidden_dim = weights["gate_bias"].shape[-1] // 4
    d_embedded, *d_states = np.split(
        np.outer(d_logits, weights["output"]),
        [embed_dim, embed_dim + hidden_dim],
        axis=1,
    )
    d_states = np.stack(d_states)
    d_gates = np.zeros_like(weights["gates"])
    d_bias = np.zeros_like(weights["gate_bias"])

    d_state, d_cell = (
        np.zeros((2, len(lengths), hidden_dim), embedded.dtype) for _ in range(2)
    )
    for (
        rows,
        inputs,
        (in_gate, forget_gate, out_gate),
        candidate,
        prev_cell,
        cell_tanh,
    ) in reversed(tape):
        active = slice(rows.shape[1])
        d_out = d_states[_DIRECTIONS, rows] + d_state[:, active]
        d_new_cell = d_cell[:, active] + d_out * out_gate * (1 - cell_tanh**2)
        gate_grads = [
            (d_new_cell * candidate, in_gate),
            (d_new_cell * prev_cell, forget_gate),
            (d_out * cell_tanh, out_gate),
        ]
        d_preact = np.dstack(
            [
                *(grad * gate * (1 - gate) for grad, gate in gate_grads),
                d_new_cell * in_gate * (1 - candidate**2),
            ]
        )
        d_gates += inputs.transpose(0, 2, 1) @ d_preact
        d_bias += d_preact.sum(axis=1, keepdims=True)
        d_inputs = d_preact @ weights["gates"].transpose(0, 2, 1)
        for direction in range(2):
            d_embedded[rows[direction]] += d_inputs[direction, :, :embed_dim]
        d_state[:, active], d_cell[:, active] = (
            d_inputs[..., embed_dim:],
            d_new_cell * forget_gate,
        )

    d_embedded = d_embedded * (embedded > 0)
    return {
        "embedding": vectors.astype(embedded.dtype).T @ d_embedded / 255,
        "embedding_bias": d_embedded.sum(axis=0),
        "gates": d_gates,
        "gate_bias": d_bias,
        "output": d_logits @ context,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _embed(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    scaled = weights["embedding"] / 255
    chunks = np.array_split(vectors, len(vectors) // _MATMUL_BATCH_ROWS + 1)
    return np.maximum(
        np.vstack([chunk.astype(scaled.dtype) @ scaled for chunk in chunks])
        + weights["embedding_bias"],
        0,
    )


def _concat_context(embedded: np.ndarray, states: np.ndarray) -> np.ndarray:
    return np.hstack([embedded, *states])


def _iter_timestep_rows(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield forward and backward row indices per timestep. Sequences are sorted longest first to avoid padding."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    starts = ends - lengths
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield np.stack([starts[:n_active] + step, ends[:n_active] - 1 - step])


def _run_recurrent_layer(
    weights: Weights,
    embedded: np.ndarray,
    lengths: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Return hidden states per direction and row. If given, ``tape`` records activations for backpropagation."""
    hidden_dim = weights["gate_bias"].shape[-1] // 4
    states = np.zeros((2, len(embedded), hidden_dim), embedded.dtype)
    state = cell = np.zeros((2, len(lengths), hidden_dim), embedded.dtype)
    for rows in _iter_timestep_rows(lengths):
        active = slice(rows.shape[1])
        inputs = np.concatenate([embedded[rows], state[:, active]], axis=2)
        prev_cell = cell[:, active]
        preact = inputs @ weights["gates"] + weights["gate_bias"]
        gates, candidate = _sigmoid(preact[..., :-hidden_dim]), np.tanh(
            preact[..., -hidden_dim:]
        )
        in_gate, forget_gate, out_gate = (
            gates[..., i * hidden_dim : (i + 1) * hidden_dim] for i in range(3)
        )
        cell = forget_gate * prev_cell + in_gate * candidate
        cell_tanh = np.tanh(cell)
        states[_DIRECTIONS, rows] = state = out_gate * cell_tanh
        if tape is not None:
            tape.append(
                (
                    rows,
                    inputs,
                    (in_gate, forget_gate, out_gate),
                    candidate,
                    prev_cell,
                    cell_tanh,
                )
            )
    return states
