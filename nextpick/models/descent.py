"""Mini-batch gradient descent within one training task, on its shard's local copy of the weights."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.operators.batches import to_matrix, to_numpy, to_vector_column

BackwardFn = Callable[[np.ndarray], np.ndarray]

_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.999
_STATISTICS_DECAY = 0.9
DICE_EPSILON = 1e-9
_NEGLIGIBLE_MOMENTUM = 1e-30
_STEPS_PER_CLEARING = 32


@dataclass(frozen=True)
class TensorSpec:
    """Spec for a layer's weights or an embedding table's rows, initialised uniformly in ``centre`` +/- ``scale``."""

    shape: tuple[int, ...]
    learning_rate: float
    scale: float = 0.0
    centre: float = 0.0

    def state_size(self, is_layer: bool) -> int:
        """Return the size of the zero-initialised optimizer state per row.

        Adam (layers) stores a step count and two moments per value. AdaGrad (tables) stores one accumulator.
        """
        return 1 + 2 * self.shape[-1] * is_layer


class ShardWeights:
    """The layers and embedding rows used by one shard, as arrays. Only the latest version of each row is kept."""

    def __init__(self, entries: pa.Table, learner: "Learner"):
        self._tensors = {**learner.tables, **learner.layers}
        self._values = {}
        self._ids = {}
        self._uses = {}
        self._states = {}
        self._messages = []
        # Adam's moments are kept separately from the states because numpy is faster on contiguous arrays.
        self._moments = {}
        for name, spec in self._tensors.items():
            rows = entries.filter(pc.field("name") == name)
            self._ids[name], latest = find_latest_rows(rows)
            self._values[name], self._uses[name] = np.empty((0, *spec.shape)), np.zeros(
                len(latest)
            )
            if len(latest):
                values, self._states[name] = (
                    to_matrix(rows[col], np.float32)[latest]
                    for col in ("values", "state")
                )
                self._values[name] = (
                    values.reshape(spec.shape) if name in learner.layers else values
                )

    def __getitem__(self, name: str) -> np.ndarray:
        return self._values[name]

    def locate(self, table: str, ids: np.ndarray) -> np.ndarray:
        """Return the positions of ``ids`` in this shard's copy of an embedding table."""
        return np.searchsorted(self._ids[table], ids)

    def update_layer(self, name: str, gradient: np.ndarray) -> None:
        """Apply one Adam step to a layer."""
        self._uses[name] += 1
        state = self._states[name]
        width = gradient.shape[-1]
        state[:, 0] += 1
        if name not in self._moments:
            self._moments[name] = (
                state[:, 1 : 1 + width].copy(),
                state[:, 1 + width :].copy(),
            )
        step, (first_moment, second_moment) = float(state[0, 0]), self._moments[name]
        if step % _STEPS_PER_CLEARING == 0:
            # Flush to zero: an inactive unit's momentum decays to subnormals, which are slow and change no weight.
            first_moment[np.abs(first_moment) < _NEGLIGIBLE_MOMENTUM] = 0
        buffer = gradient - first_moment
        first_moment += np.multiply(buffer, 1 - _MOMENTUM, out=buffer)
        np.square(gradient, out=buffer)
        buffer -= second_moment
        second_moment += np.multiply(buffer, 1 - _VARIANCE_DECAY, out=buffer)
        step_size = (
            self._tensors[name].learning_rate
            * math.sqrt(1 - _VARIANCE_DECAY**step)
            / (1 - _MOMENTUM**step)
        )
        np.sqrt(second_moment, out=buffer)
        buffer += 1e-6
        self._values[name] -= np.divide(
            step_size * first_moment, buffer, out=buffer
        ).reshape(gradient.shape)

    def update_rows(
        self, table: str, positions: np.ndarray, gradients: np.ndarray
    ) -> None:
        """Apply one row-wise AdaGrad step. Updates to rarely seen rows are roughly proportional to their gradients."""
        rows, counts, gradient = _sum_gradients_by_row(positions, gradients)
        values = self._values[table]
        sum_squares = self._states[table][:, 0]
        sum_squares[rows] += (gradient**2).sum(axis=1)
        self._uses[table][rows] += counts
        gradient *= (
            self._tensors[table].learning_rate / np.sqrt(1 + sum_squares[rows])
        )[:, None]
        values[rows] = values.take(rows, axis=0) - gradient

    def track(self, name: str, batch_value: np.ndarray) -> None:
        """Update an exponential moving average with this batch's value."""
        self._uses[name] += 1
        self._values[name] += (1 - _STATISTICS_DECAY) * (
            batch_value - self._values[name]
        )

    def send(self, name: str, row: int, values: np.ndarray) -> None:
        """Queue extra values for the task to emit along with the changed rows."""
        self._messages.append(
            build_weight_batch(name, np.array([row]), values.reshape(1, -1), np.ones(1))
        )

    def changed_rows(self) -> Iterator[pa.RecordBatch]:
        yield from self._messages
        for name, moments in self._moments.items():
            self._states[name][:, 1:] = np.hstack(moments)
        for name, ids in self._ids.items():
            used = self._uses[name] > 0
            if used.any():
                values = self._values[name].reshape(len(ids), -1)
                yield build_weight_batch(
                    name,
                    ids[used],
                    values[used],
                    self._uses[name][used],
                    self._states[name][used],
                )


class Learner(Protocol):
    """A model that can be trained per shard, defined by its embedding ``tables``, ``layers`` and training step."""

    tables: Mapping[str, TensorSpec]
    layers: Mapping[str, TensorSpec]

    def learn(
        self, weights: ShardWeights, examples: pa.Table, rng: np.random.Generator
    ) -> Iterator[tuple]:
        """Update ``weights`` batch by batch, yielding each batch's prediction count, total loss and hit count."""


def build_weight_batch(
    name: str,
    ids: np.ndarray,
    values: np.ndarray,
    use_counts: np.ndarray,
    states: np.ndarray | None = None,
) -> pa.RecordBatch:
    vectors = (
        to_vector_column(matrix.astype(np.float32))
        for matrix in (values, values[:, :0] if states is None else states)
    )
    return pa.record_batch(
        [pa.repeat(name, len(ids)), ids, *vectors, use_counts],
        ["name", "row", "values", "state", "uses"],
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    result = np.negative(x)
    with np.errstate(over="ignore"):
        np.exp(result, out=result)
    result += 1
    return np.reciprocal(result, out=result)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def dense_tensor_specs(
    widths: Sequence[int], activation: str, learning_rate: float
) -> dict[str, TensorSpec]:
    """Return the tensor specs for a stack of dense layers, with ``activation`` after all but the last."""
    specs = {}
    for layer, (n_in, n_out) in enumerate(zip(widths, widths[1:]), start=1):
        is_hidden = layer < len(widths) - 1
        gain = 4 if is_hidden and activation == "sigmoid" else 1
        specs[f"weights{layer}"] = TensorSpec(
            (n_in, n_out), learning_rate, gain * math.sqrt(6 / (n_in + n_out))
        )
        specs[f"bias{layer}"] = TensorSpec((n_out,), learning_rate)
        if is_hidden and activation == "dice":
            init_values = {"alpha": 0.25, "beta": 1.0, "mean": 0.0, "variance": 1.0}
            specs |= {
                f"{name}{layer}": TensorSpec((n_out,), learning_rate, centre=v)
                for name, v in init_values.items()
            }
    return specs


def forward_dense_stack(
    weights: ShardWeights,
    x: np.ndarray,
    n_layers: int,
    activation: str,
    is_training: bool,
) -> tuple[np.ndarray, BackwardFn]:
    """Run the forward pass and return the output and a backward function.

    The backward function takes the output gradient, updates the layers and returns the gradient of ``x``.
    """
    grad_fns = []
    for layer in range(1, n_layers + 1):
        x, grad_fn = _linear(weights, layer, x)
        grad_fns.append(grad_fn)
        if layer < n_layers:
            x, grad_fn = (
                _dice(weights, layer, x, is_training)
                if activation == "dice"
                else _activate(activation, x)
            )
            grad_fns.append(grad_fn)

    def backward(gradient: np.ndarray) -> np.ndarray:
        for grad_fn in reversed(grad_fns):
            gradient = grad_fn(gradient)
        return gradient

    return x, backward


def find_latest_rows(versions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of ``row`` and the index of the latest version of each."""
    rows = to_numpy(versions["row"], np.int64)
    if "version" not in versions.column_names:
        return np.unique(rows, return_index=True)
    latest_first = np.argsort(-to_numpy(versions["version"], np.int64), kind="stable")
    ids, first_indices = np.unique(rows[latest_first], return_index=True)
    return ids, latest_first[first_indices]


def _sum_gradients_by_row(
    positions: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct positions with their counts and summed gradients. Most occur once and skip the reduction."""
    order = positions.argsort(kind="stable")
    sorted_positions = positions[order]
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = sorted_positions[1:] != sorted_positions[:-1]
    (boundaries,) = is_boundary.nonzero()
    starts = boundaries[:-1]
    counts = boundaries[1:] - boundaries[:-1]
    sums = gradients.take(order[starts], axis=0)
    is_repeated = counts > 1
    repeated_grads = gradients.take(order[is_repeated.repeat(counts)], axis=0)
    n_repeats = counts[is_repeated]
    sums[is_repeated] = np.add.reduceat(repeated_grads, n_repeats.cumsum() - n_repeats)
    return sorted_positions[starts], counts, sums


def _linear(
    weights: ShardWeights, layer: int, x: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    def backward(gradient: np.ndarray) -> np.ndarray:
        input_grad = gradient @ weights[f"weights{layer}"].T
        weights.update_layer(f"weights{layer}", x.T @ gradient)
        weights.update_layer(f"bias{layer}", gradient.sum(axis=0))
        return input_grad

    return x @ weights[f"weights{layer}"] + weights[f"bias{layer}"], backward


def _activate(activation: str, x: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
    if activation == "relu":
        return np.maximum(x, 0), lambda gradient: gradient * (x > 0)
    y = sigmoid(x)
    return y, lambda gradient: gradient * y * (1 - y)


def _dice(
    weights: ShardWeights, layer: int, x: np.ndarray, is_training: bool
) -> tuple[np.ndarray, BackwardFn]:
    """Apply the Dice activation. It uses running statistics, so a row's score at inference is batch-independent."""
    alpha, beta, mean, variance = (
        weights[f"{name}{layer}"] for name in ("alpha", "beta", "mean", "variance")
    )
    if is_training:
        weights.track(f"mean{layer}", x.mean(axis=0))
        weights.track(f"variance{layer}", ((x - mean) ** 2).mean(axis=0))
    std = np.sqrt(variance + DICE_EPSILON)
    standardised = (x - mean) / std
    gate = sigmoid(beta * standardised)
    slope = alpha + (1 - alpha) * gate

    def backward(gradient: np.ndarray) -> np.ndarray:
        gate_logit_grad = gradient * x * (1 - alpha) * gate * (1 - gate)
        input_grad = gradient * slope + gate_logit_grad * beta / std
        weights.update_layer(f"alpha{layer}", (gradient * x * (1 - gate)).sum(axis=0))
        weights.update_layer(
            f"beta{layer}", (gate_logit_grad * standardised).sum(axis=0)
        )
        return input_grad

    return x * slope, backward
