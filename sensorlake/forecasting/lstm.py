"""LSTM forecaster: LSTM 64, dropout 0.2, LSTM 32 and six outputs, trained with MSE loss.

Training is data-parallel, using parameter averaging (McDonald et al., 2010). Segments are
hash-partitioned into a fixed number of *shards* by city and first sequence number. In each of
several rounds per epoch, every shard runs Adam from the shared state on its next slice of
sequences. The resulting states, including Adam's moments, are averaged, weighted by sequence count.
The model therefore depends only on the data and parameters, never on the cluster. Sequences stay
on the executors, and all of them are used.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.forecasting.arrays import (
    Chunk,
    Weights,
    examples,
    find_sequences,
    sum_over_tasks,
)
from sensorlake.forecasting.scaler import Scaler
from sensorlake.reporting import LOG
from sensorlake.schemas import FEATURES, HORIZON, WINDOW
from sensorlake.session import materialize, settings

_LOWER_UNITS, _UPPER_UNITS = 64, 32
_DROPOUT = 0.2
_BATCH_SIZE = 32
_LEARNING_RATE = 0.001
_SCORING_BATCH_SIZE = 32
_UNROLL_BATCH_SIZE = 1024
_CACHE_LINE_BYTES = 64

# An LSTM layer maps [input, previous output, 1] to its input, forget, output and candidate gates.
_WEIGHT_SHAPES = {
    "lower": (4 * _LOWER_UNITS, len(FEATURES) + _LOWER_UNITS + 1),
    "upper": (4 * _UPPER_UNITS, _LOWER_UNITS + _UPPER_UNITS + 1),
    "dense": (HORIZON, _UPPER_UNITS + 1),
}

# Sequences are shuffled within chunks, so pin the Arrow batch size to keep training reproducible.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
}


def fit(
    segments: DataFrame,
    scaler: Scaler,
    max_epochs: int = 50,
    patience: int = 5,
    seed: int = 0,
    num_shards: int = 8,
    syncs_per_epoch: int = 3,
) -> Weights:
    """Train the model and return the weights from the epoch with the lowest validation error.

    Training stops early after ``patience`` consecutive epochs without improvement. ``num_shards``
    sets the number of parallel tasks, so increase it for large datasets.
    """
    segment_hash = F.xxhash64("city_name", "first_seq_no")
    sharded_df = segments.repartitionById(
        num_shards, F.pmod(segment_hash, num_shards).cast("int")
    )
    sharded_df = materialize(
        sharded_df.sortWithinPartitions(segment_hash, "city_name", "first_seq_no")
    )
    state = _AdamOptimizer.first_state(init_weights(seed))
    best_weights = _AdamOptimizer(state).weights
    best_mse = np.inf
    best_epoch = 0
    with settings(segments.sparkSession, _ARROW_BATCH_CONF):
        for epoch in range(1, max_epochs + 1):
            for sync_round in range(syncs_per_epoch):
                train_fn = partial(
                    _train_shard_round,
                    state,
                    (seed, epoch),
                    sync_round,
                    syncs_per_epoch,
                )
                totals = sum_over_tasks(sharded_df, scaler, train_fn)
                state = (
                    (totals[1:] / totals[0]).astype(np.float32) if totals[0] else state
                )
            weights = _AdamOptimizer(state).weights
            sse, target_count = sum_over_tasks(
                sharded_df, scaler, partial(_evaluate_shard, weights)
            )
            mse = sse / target_count * scaler.span[0] ** 2
            LOG.info("epoch %d: validation mean squared error %.3f", epoch, mse)
            if mse < best_mse:
                best_weights, best_mse, best_epoch = weights, mse, epoch
            elif epoch - best_epoch >= patience:
                break
    return best_weights


def predict(weights: Weights, windows: np.ndarray) -> np.ndarray:
    batches = np.split(
        windows, range(_SCORING_BATCH_SIZE, len(windows), _SCORING_BATCH_SIZE)
    )
    get_network = lru_cache(1)(_LSTMNetwork)
    weights_f32 = {name: matrix.astype(np.float32) for name, matrix in weights.items()}
    return np.vstack(
        [get_network(len(batch)).predict(weights_f32, batch) for batch in batches],
        dtype=float,
    )


def init_weights(seed: int) -> Weights:
    """Initialize Glorot-uniform weights, with biases of 1 for the forget gates and 0 elsewhere."""
    rng = np.random.default_rng(seed)
    weights = {}
    for name, shape in _WEIGHT_SHAPES.items():
        matrix = rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
        matrix[:, -1] = 0
        if name != "dense":
            matrix[len(matrix) // 4 : len(matrix) // 2, -1] = 1
        weights[name] = matrix
    return weights


def gradient(
    weights: Weights, windows: np.ndarray, targets: np.ndarray, kept: np.ndarray
) -> Weights:
    """Compute the gradient of the MSE loss. ``kept`` is the dropout mask between the two layers."""
    return _LSTMNetwork(len(windows), windows.dtype).gradient(
        weights, windows, targets, kept
    )


class _LSTMLayer:
    """An LSTM layer with buffers for a fixed batch size, shaped (step, feature, sequence).

    At these sizes, allocating an array costs as much as the arithmetic on it. Buffers are
    therefore preallocated, and each pass overwrites the results of the previous one.
    """

    def __init__(self, width: int, units: int, batch_size: int, dtype: DTypeLike):
        def allocate(*shape: int) -> np.ndarray:
            return _aligned_zeros((*shape, batch_size), dtype)

        concat_size = width + units + 1
        self._seen = allocate(WINDOW + 1, concat_size)
        self._d_seen = allocate(WINDOW, concat_size)
        self._seen[:, -1] = 1
        self.inputs, self.outputs = self._seen[:-1, :width], self._seen[1:, width:-1]
        self.d_inputs = self._d_seen[:, :width]
        gates = allocate(WINDOW, 4 * units)
        cells = allocate(WINDOW + 1, units)
        step_buffers = (
            self._seen,
            gates,
            gates[:, : 3 * units],
            *np.split(gates, 4, axis=1),
        )
        self._steps = list(
            zip(*step_buffers, cells, cells[1:], allocate(WINDOW, units), self.outputs)
        )
        self._d_gates = allocate(4 * units)
        self._spare = allocate(3, units)
        self._halved, self._d_step = _aligned_zeros((2, 4 * units, concat_size), dtype)
        self._width, self._units = width, units

    def forward(self, matrix: np.ndarray) -> None:
        """Compute ``outputs`` from ``inputs``."""
        # Since sigmoid(x) = (1 + tanh(x / 2)) / 2, a single tanh call covers all four gates.
        scaled_matrix = self._halved
        scratch = self._spare[0]
        half = np.array(0.5, self._halved.dtype)
        scaled_matrix[:] = matrix
        scaled_matrix[: 3 * self._units] *= half
        for step in self._steps:
            (
                concat,
                gates,
                sigmoid_gates,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
            ) = step[:7]
            prev_cell, cell, tanh_cell, output = step[7:]
            np.tanh(np.matmul(scaled_matrix, concat, gates), gates)
            sigmoid_gates *= half
            sigmoid_gates += half
            np.multiply(forget_gate, prev_cell, cell)
            cell += np.multiply(input_gate, candidate, scratch)
            np.multiply(output_gate, np.tanh(cell, tanh_cell), output)

    def backward(self, matrix: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
        """Backpropagate through time to compute ``d_inputs``, and return the weight gradient."""
        d_cell, d_tanh_cell, scratch = self._spare
        d_cell[:] = d_hidden = 0
        one = np.array(1, d_cell.dtype)
        matrix_t = matrix.T
        d_matrix = np.zeros_like(matrix)
        d_gates = self._d_gates
        d_input_gate, d_forget_gate, d_output_gate, d_candidate = d_gates.reshape(
            4, *d_cell.shape
        )
        for step, d_output, d_concat in zip(
            self._steps[::-1], d_outputs[::-1], self._d_seen[::-1]
        ):
            (
                concat,
                _,
                sigmoid_gates,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                prev_cell,
                _,
                tanh_cell,
                _,
            ) = step
            np.subtract(one, sigmoid_gates, d_gates[: len(sigmoid_gates)])
            np.multiply(np.add(d_hidden, d_output, scratch), output_gate, d_tanh_cell)
            d_output_gate *= np.multiply(d_tanh_cell, tanh_cell, scratch)
            d_tanh_cell *= np.subtract(one, np.square(tanh_cell, scratch), scratch)
            d_cell += d_tanh_cell
            d_input_gate *= np.multiply(
                np.multiply(d_cell, input_gate, d_candidate), candidate, scratch
            )
            d_candidate *= np.subtract(one, np.square(candidate, scratch), scratch)
            d_cell *= forget_gate
            d_forget_gate *= np.multiply(d_cell, prev_cell, scratch)
            d_hidden = np.matmul(matrix_t, d_gates, d_concat)[self._width : -1]
            d_matrix += np.matmul(d_gates, concat.T, self._d_step)
        return d_matrix


class _LSTMNetwork:
    """The two-layer LSTM network, reusable across batches of ``batch_size`` sequences."""

    def __init__(self, batch_size: int, dtype: DTypeLike = np.float32):
        self._lower = _LSTMLayer(len(FEATURES), _LOWER_UNITS, batch_size, dtype)
        self._upper = _LSTMLayer(_LOWER_UNITS, _UPPER_UNITS, batch_size, dtype)

    def predict(
        self, weights: Weights, windows: np.ndarray, kept: np.ndarray | int = 1
    ) -> np.ndarray:
        self._lower.inputs[:] = windows.transpose(1, 2, 0)
        self._lower.forward(weights["lower"])
        np.multiply(self._lower.outputs, kept, self._upper.inputs)
        self._upper.forward(weights["upper"])
        return (weights["dense"] @ _append_bias_row(self._upper.outputs[-1])).T

    def gradient(
        self,
        weights: Weights,
        windows: np.ndarray,
        targets: np.ndarray,
        kept: np.ndarray,
    ) -> Weights:
        d_predictions = (self.predict(weights, windows, kept).T - targets.T) * (
            2 / targets.size
        )
        d_upper_outputs = np.zeros_like(self._upper.outputs)
        d_upper_outputs[-1] = weights["dense"][:, :-1].T @ d_predictions
        upper_grad = self._upper.backward(weights["upper"], d_upper_outputs)
        self._upper.d_inputs *= kept
        lower_grad = self._lower.backward(weights["lower"], self._upper.d_inputs)
        dense_grad = d_predictions @ _append_bias_row(self._upper.outputs[-1]).T
        return {"lower": lower_grad, "upper": upper_grad, "dense": dense_grad}


class _AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015) that updates its own copy of the weights.

    ``state`` is a flat vector of the step count, the weights, and the first and second moments.
    """

    def __init__(self, shared: np.ndarray):
        self.state = shared.astype(np.float32)
        self._packed, self._momentum, self._energy = self.state[1:].reshape(3, -1)
        self.weights = _unflatten_weights(self._packed)

    @staticmethod
    def first_state(weights: Weights) -> np.ndarray:
        flat_weights = _flatten_weights(weights)
        return np.concatenate(
            [[0], flat_weights, np.zeros(2 * len(flat_weights))]
        ).astype(np.float32)

    def step(self, gradients: Weights) -> None:
        grad = _flatten_weights(gradients)
        self.state[0] += 1
        step_count = float(self.state[0])
        self._momentum += 0.1 * (grad - self._momentum)
        self._energy += 0.001 * (grad * grad - self._energy)
        step_size = (
            _LEARNING_RATE * (1 - 0.999**step_count) ** 0.5 / (1 - 0.9**step_count)
        )
        self._packed -= step_size * self._momentum / (np.sqrt(self._energy) + 1e-7)


def _train_shard_round(
    shared: np.ndarray,
    seed: tuple[int, int],
    turn: int,
    turns: int,
    chunks: Iterator[Chunk],
) -> np.ndarray:
    """Train a shard for one round; return its sequence count and its state weighted by that count.

    All ``turns`` rounds of an epoch use the same permutation; ``turn`` selects this round's slice.
    """
    shard_id = TaskContext.get().partitionId()
    shuffle_rng, *dropout_rngs = np.random.default_rng([*seed, shard_id]).spawn(
        1 + turns
    )
    optimizer = _AdamOptimizer(shared)
    get_network = lru_cache(2)(_LSTMNetwork)
    sequence_count = 0
    for rows, segments in chunks:
        starts = shuffle_rng.permutation(find_sequences(segments, training=True).start)[
            turn::turns
        ]
        for windows, targets in examples(rows.astype(np.float32), starts, _BATCH_SIZE):
            draws = dropout_rngs[turn].random(
                (WINDOW, _LOWER_UNITS, len(windows)), dtype=np.float32
            )
            dropout_mask = (draws >= _DROPOUT) / np.float32(1 - _DROPOUT)
            optimizer.step(
                get_network(len(windows)).gradient(
                    optimizer.weights, windows, targets, dropout_mask
                )
            )
        sequence_count += len(starts)
    return np.concatenate(
        [[sequence_count], sequence_count * optimizer.state.astype(float)]
    )


def _evaluate_shard(weights: Weights, chunks: Iterator[Chunk]) -> np.ndarray:
    """Return a shard's sum of squared validation errors and its number of target values."""
    totals = np.zeros(2)
    for rows, segments in chunks:
        validation_starts = find_sequences(segments, training=False).start
        for windows, targets in examples(rows, validation_starts, _UNROLL_BATCH_SIZE):
            totals += np.square(predict(weights, windows) - targets).sum(), targets.size
    return totals


def _aligned_zeros(shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
    """Allocate a cache-line-aligned zero array, so SIMD accesses don't span two cache lines."""
    num_bytes = np.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _append_bias_row(outputs: np.ndarray) -> np.ndarray:
    return np.concatenate([outputs, np.ones_like(outputs[:1])])


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in _WEIGHT_SHAPES])


def _unflatten_weights(flat_weights: np.ndarray) -> Weights:
    """Return the matrices as views into ``flat_weights``, so they reflect in-place updates."""
    end_offsets = np.cumsum(
        [rows * columns for rows, columns in _WEIGHT_SHAPES.values()]
    )
    parts = np.split(flat_weights, end_offsets)
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(_WEIGHT_SHAPES.items(), parts)
    }
