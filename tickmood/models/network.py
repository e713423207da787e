"""Small recurrent networks in NumPy: the arithmetic that a task does on its share of the windows.

A layer is a function of its weights and a batch. It returns its output together with a function that turns
the gradient of that output into the gradients of the input and of the weights.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np

from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)

Backward = Callable[[np.ndarray], tuple[np.ndarray, list[np.ndarray]]]


@dataclass(frozen=True)
class Layer:
    """``kind`` is ``lstm``, ``bilstm``, ``simple`` (a tanh recurrence), ``relu`` or ``linear``.

    A recurrent layer passes on its state after every step if ``sequences`` is set, else only the last.
    """

    kind: str
    units: int
    sequences: bool = False

    def shapes(self, inputs: int) -> list[tuple[int, ...]]:
        """The shapes of the layer's weights: on the input, on the state if it has one, and the bias."""
        if self.kind in ("relu", "linear"):
            return [(inputs, self.units), (self.units,)]
        width = self.units * (1 if self.kind == "simple" else 4)
        return [(inputs, width), (self.units, width), (width,)] * self.directions

    @property
    def directions(self) -> int:
        """How many times the layer reads its input."""
        return 2 if self.kind == "bilstm" else 1


def _dense(
    weights: Sequence[np.ndarray], batch: np.ndarray, rectify: bool
) -> tuple[np.ndarray, Backward]:
    kernel, bias = weights
    output = np.maximum(batch @ kernel + bias, 0) if rectify else batch @ kernel + bias

    def backward(slope: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        slope = slope * (output > 0) if rectify else slope
        return slope @ kernel.T, [batch.T @ slope, slope.sum(axis=0)]

    return output, backward


def _tanh_cell(
    signal: np.ndarray, memory: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Callable]:
    state = np.tanh(signal)
    return (
        state,
        memory,
        lambda on_state, on_memory: (on_state * (1 - state * state), on_memory),
    )


def _lstm_cell(
    signal: np.ndarray, memory: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Callable]:
    """The signal holds the input, forget and output gates, then the candidate memory."""
    # Each part gets one stretch of memory, on which NumPy is several times as fast as on some columns of the signal.
    parts = signal.reshape(len(signal), 4, -1).swapaxes(0, 1).copy()
    gates, admit, keep, show, candidate = (
        parts[:3],
        parts[0],
        parts[1],
        parts[2],
        parts[3],
    )
    gates *= 0.5
    np.tanh(parts, out=parts)
    gates *= 0.5
    gates += 0.5
    new_memory = keep * memory + admit * candidate
    squashed = np.tanh(new_memory)

    def backward(
        on_state: np.ndarray, on_memory: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        on_memory = on_memory + on_state * show * (1 - squashed * squashed)
        on_parts = np.empty_like(parts)
        np.multiply(on_memory, candidate, out=on_parts[0])
        np.multiply(on_memory, memory, out=on_parts[1])
        np.multiply(on_state, squashed, out=on_parts[2])
        np.multiply(on_memory * admit, 1 - candidate * candidate, out=on_parts[3])
        on_gates = on_parts[:3]
        on_gates *= gates
        on_gates *= 1 - gates
        return on_parts.swapaxes(0, 1).reshape(len(memory), -1), on_memory * keep

    return show * squashed, new_memory, backward


def _recurrent(
    cell: Callable, weights: Sequence[np.ndarray], batch: np.ndarray, sequences: bool
) -> tuple[np.ndarray, Backward]:
    """Run a cell over a batch of shape (steps, windows, inputs), from a state of zeros."""
    kernel, feedback, bias = weights
    n_steps, n_windows, n_inputs = batch.shape
    # NumPy has no fast matrix product for a single input.
    signals = batch @ kernel if n_inputs > 1 else np.ascontiguousarray(batch) * kernel
    signals += bias
    states = np.zeros((n_steps + 1, n_windows, len(feedback)), batch.dtype)
    undo = []
    memory = states[0]
    for step, signal in enumerate(signals):
        if step:
            signal += states[step] @ feedback
        states[step + 1], memory, step_back = cell(signal, memory)
        undo.append(step_back)

    def backward(slope: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        on_signals = np.empty((n_steps, n_windows, len(bias)), batch.dtype)
        on_state, on_memory = 0 if sequences else slope, 0
        for step in reversed(range(n_steps)):
            on_signals[step], on_memory = undo[step](
                on_state + slope[step] if sequences else on_state, on_memory
            )
            if step:
                on_state = on_signals[step] @ feedback.T
        on_all = on_signals.reshape(-1, len(bias))
        on_weights = [
            np.dot(fed.reshape(len(on_all), -1).T, on_all)
            for fed in (batch, states[:-1])
        ]
        return on_signals @ kernel.T, [*on_weights, on_all.sum(axis=0)]

    return states[1:] if sequences else states[-1], backward


def _bidirectional(
    weights: Sequence[np.ndarray], batch: np.ndarray, sequences: bool
) -> tuple[np.ndarray, Backward]:
    realign = slice(None, None, -1 if sequences else 1)
    onward, onward_back = _recurrent(_lstm_cell, weights[:3], batch, sequences)
    reverse, reverse_back = _recurrent(_lstm_cell, weights[3:], batch[::-1], sequences)

    def backward(slope: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        on_onward, on_reverse = np.split(slope, 2, axis=-1)
        (first, first_weights), (second, second_weights) = onward_back(
            on_onward
        ), reverse_back(on_reverse[realign])
        return first + second[::-1], first_weights + second_weights

    return np.concatenate([onward, reverse[realign]], axis=-1), backward


def _apply_layer(
    layer: Layer, weights: Sequence[np.ndarray], batch: np.ndarray
) -> tuple[np.ndarray, Backward]:
    if layer.kind in ("relu", "linear"):
        return _dense(weights, batch, layer.kind == "relu")
    if layer.kind == "bilstm":
        return _bidirectional(weights, batch, layer.sequences)
    return _recurrent(
        {"lstm": _lstm_cell, "simple": _tanh_cell}[layer.kind],
        weights,
        batch,
        layer.sequences,
    )


def _weight_shapes(layers: Sequence[Layer]) -> list[list[tuple[int, ...]]]:
    inputs = [1, *(layer.units * layer.directions for layer in layers)]
    return [layer.shapes(width) for layer, width in zip(layers, inputs)]


@dataclass(frozen=True)
class Network:
    """Layers from one value per step to one output, with all their weights in one flat array.

    A ``relative`` network reads a window's steps in units of their root mean square and predicts the next
    step in those units. Any other reads the window as it is and predicts the next value.
    """

    layers: tuple[Layer, ...]
    weights: np.ndarray
    relative: bool = False

    @classmethod
    def untrained(cls, layers: Sequence[Layer], seed: int = 0) -> Network:
        """A relative network with Glorot weights, whose zero output layer makes it repeat the last value."""
        random = np.random.default_rng(seed)
        shapes = [
            shape for layer_shapes in _weight_shapes(layers) for shape in layer_shapes
        ]
        limits = [
            np.sqrt(6 / sum(shape)) if len(shape) == 2 else 0 for shape in shapes[:-2]
        ] + [0, 0]
        parts = [
            random.uniform(-limit, limit, np.prod(shape))
            for shape, limit in zip(shapes, limits)
        ]
        return cls(
            tuple(layers), np.concatenate(parts).astype(np.float32), relative=True
        )

    def run(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Predictions for windows of shape (n, steps), and the map from their gradient to the weights'."""
        base, unit, inputs = 0.0, np.ones(len(windows)), windows
        if self.relative:
            steps = np.diff(windows, axis=1)
            base, unit = windows[:, -1], np.sqrt(np.mean(steps * steps, axis=1))
            inputs = steps / np.where(unit > 0, unit, 1)[:, None]
        batch = inputs.T[:, :, None].astype(self.weights.dtype)
        undo = []
        start = 0
        for layer, shapes in zip(self.layers, _weight_shapes(self.layers)):
            own = []
            for shape in shapes:
                own.append(
                    self.weights[start : start + math.prod(shape)].reshape(shape)
                )
                start += own[-1].size
            batch, layer_back = _apply_layer(layer, own, batch)
            undo.append(layer_back)

        def backward(on_predictions: np.ndarray) -> np.ndarray:
            slope, on_weights = (on_predictions * unit)[:, None].astype(
                self.weights.dtype
            ), []
            for layer_back in reversed(undo):
                slope, on_own = layer_back(slope)
                on_weights = on_own + on_weights
            return np.concatenate([part.ravel() for part in on_weights])

        return base + unit * batch[:, 0], backward

    def to_bytes(self) -> bytes:
        """The network as a NumPy ``.npz`` file."""
        file = io.BytesIO()
        layers = json.dumps([asdict(layer) for layer in self.layers])
        np.savez(file, layers=layers, weights=self.weights, relative=self.relative)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Network:
        """Read what :meth:`to_bytes` wrote. The file holds only numbers and text, never code."""
        saved = np.load(io.BytesIO(content), allow_pickle=False)
        layers = tuple(Layer(**layer) for layer in json.loads(saved["layers"].item()))
        expected = sum(
            np.prod(shape) for shapes in _weight_shapes(layers) for shape in shapes
        )
        if saved["weights"].shape != (expected,):
            raise ValueError(
                f"the layers need {expected} weights, but the file has {saved['weights'].size}"
            )
        return cls(layers, saved["weights"], bool(saved["relative"]))
