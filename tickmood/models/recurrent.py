"""Distributed training of recurrent models, and inference with these or externally trained networks.

Training uses local SGD with model averaging (McDonald, Hall and Mann 2010; Stich 2019). An epoch has several
rounds. In each round, every task runs Adam on its shard from the same weights and moments, and the results are
averaged by tree aggregation. Only this state is transferred, and a failed task simply reprocesses its shard.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, pmod, xxhash64

from tickmood.models.network import Layer, Network
from tickmood.models.stopping import Epoch
from tickmood.operators.series import WINDOW_SIZE
from tickmood.sources import files
from tickmood.workspace import checkpoint_dataframe, register_module_by_value

register_module_by_value(__name__)

# The architecture for initial training, and a larger one for monthly retraining.
ARCHITECTURES = {
    "stacked": (
        Layer("lstm", 50, sequences=True),
        Layer("lstm", 64),
        Layer("linear", 32),
        Layer("linear", 16),
        Layer("linear", 1),
    ),
    "bidirectional": (
        Layer("bilstm", 50, sequences=True),
        Layer("bilstm", 64, sequences=True),
        Layer("bilstm", 64),
        Layer("relu", 32),
        Layer("relu", 16),
        Layer("linear", 1),
    ),
}

_SAMPLE_BYTES = 8 * (WINDOW_SIZE + 1)
_SMALL_SHARD = 1024
_LEAST_SHARDS = 8
_MOST_ROUNDS = 16
_SCORING_BATCH = 256
_UPDATE_CHUNK_SIZE = 16_384
_AVERAGING_FAN_IN = 16
_SHARD_TOTALS_SCHEMA = "shard int, measured binary, state binary"
_ZIP_SIGNATURE = b"PK"


def _to_matrix(windows: pa.Array) -> np.ndarray:
    return windows.flatten().to_numpy(zero_copy_only=False).reshape(len(windows), -1)


def _score_in_batches(
    score_fn: Callable[[np.ndarray], np.ndarray], windows: np.ndarray
) -> np.ndarray:
    starts = range(0, len(windows), _SCORING_BATCH)
    return np.concatenate(
        [score_fn(windows[start : start + _SCORING_BATCH]) for start in starts]
    )


def _load_network(content: bytes) -> Callable[[np.ndarray], np.ndarray]:
    if content.startswith(_ZIP_SIGNATURE):
        network = Network.from_bytes(content)
        return lambda windows: network.run(windows)[0]

    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    (model_input,) = session.get_inputs()
    dtype = np.float64 if model_input.type == "tensor(double)" else np.float32
    return lambda windows: session.run(
        None, {model_input.name: windows[:, :, None].astype(dtype)}
    )[0].ravel()


@dataclass(frozen=True)
class SequenceModel:
    """A serialized :class:`Network`, or an ONNX graph mapping (n, steps, 1) inputs to one value per window."""

    kind: ClassVar[str] = "sequence"
    content: bytes

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``predicted_y``, the prediction for ``x``. Each task loads the network once."""
        content = self.content

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_fn = _load_network(content)
            for windows in batches:
                yield pa.array(
                    _score_in_batches(score_fn, _to_matrix(windows)),
                    pa.float64(),
                    from_pandas=True,
                )

        return samples.withColumn("predicted_y", score("x"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        files.write_bytes(spark, f"{path}/network", self.content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SequenceModel:
        """Load a saved model."""
        return cls.from_file(spark, f"{path}/network")

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> SequenceModel:
        """Load a network file, failing fast on the driver rather than in every task if it is invalid."""
        content = files.read_bytes(spark, path)
        _load_network(content)
        return cls(content)


@dataclass(frozen=True)
class Adam:
    """Adam optimizer hyperparameters (Kingma and Ba 2015)."""

    batch_size: int = 32
    learning_rate: float = 0.001
    first_decay: float = 0.9
    second_decay: float = 0.999
    epsilon: float = 1e-10

    def step(self, state: np.ndarray, gradient: np.ndarray, number: int) -> None:
        """Update the weights and both moments in place, in chunks that fit in the CPU cache."""
        bias_correction = math.sqrt(1 - self.second_decay**number) / (
            1 - self.first_decay**number
        )
        for start in range(0, len(gradient), _UPDATE_CHUNK_SIZE):
            chunk = slice(start, start + _UPDATE_CHUNK_SIZE)
            (weights, first_moment, second_moment), grad = (
                state[:, chunk],
                gradient[chunk],
            )
            first_moment += (1 - self.first_decay) * (grad - first_moment)
            second_moment += (1 - self.second_decay) * (grad * grad - second_moment)
            weights -= (
                self.learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + self.epsilon)
            )


@dataclass(frozen=True)
class Schedule:
    """The number of averaging ``rounds`` per epoch and of ``shards`` per round. Rounds use disjoint samples."""

    rounds: int
    shards: int

    @classmethod
    def of(
        cls, n_samples: int, state_bytes: int, shard_samples: int | None = None
    ) -> Schedule:
        """Derive a schedule from the sample count and the state size.

        By default a shard is twice the size of the state its task returns, which bounds network traffic.
        Smaller datasets are still split into up to eight shards, so that they do not run in a single task.
        """
        target_shard_size = shard_samples or max(
            math.ceil(2 * state_bytes / _SAMPLE_BYTES), _SMALL_SHARD
        )
        n_shards = max(
            n_samples // target_shard_size,
            min(math.ceil(n_samples / _SMALL_SHARD), _LEAST_SHARDS),
        )
        rounds = min(max(n_shards // _LEAST_SHARDS, 1), _MOST_ROUNDS)
        return cls(rounds, n_shards // rounds)


@dataclass(frozen=True)
class _RoundState:
    """The initial state shared by all tasks in a round.

    ``shared`` broadcasts the epoch's initial weights and the current state: rows of weights and Adam's two moments.
    """

    layers: tuple[Layer, ...]
    shared: Broadcast
    n_steps: int
    adam: Adam
    seed: tuple[int, ...]

    def train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on one shard, and evaluate the epoch's initial network on the same data.

        ``measured`` holds the sample count and the sums of squared and absolute errors. ``state`` is weighted
        by the sample count.
        """
        initial_weights, state = self.shared.value
        initial_network = Network(self.layers, initial_weights, relative=True)
        state = state.copy()
        network = replace(initial_network, weights=state[0])
        adam = self.adam
        n_steps = self.n_steps
        metrics = np.zeros(3)
        rng = np.random.default_rng(self.seed)
        for batch in batches:
            windows = _to_matrix(batch["x"])
            targets = batch["y"].to_numpy()
            errors = (
                _score_in_batches(lambda chunk: initial_network.run(chunk)[0], windows)
                - targets
            )
            metrics += len(errors), errors @ errors, np.abs(errors).sum()
            for indices in np.array_split(
                rng.permutation(len(targets)), math.ceil(len(targets) / adam.batch_size)
            ):
                predicted, backward = network.run(windows[indices])
                n_steps += 1
                adam.step(
                    state,
                    backward(2 * (predicted - targets[indices]) / len(indices)),
                    n_steps,
                )
        shard_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        weighted_state = float(metrics[0]) * state
        yield pa.record_batch(
            {
                "shard": shard_id,
                "measured": [metrics.tobytes()],
                "state": [weighted_state.tobytes()],
            }
        )


def _sum_shard_totals(totals: pa.Table) -> pa.Table:
    """Sum shard totals into one row, in shard order so that rounding does not depend on task completion order."""
    totals = totals.sort_by("shard")
    sums = {
        name: [
            sum(
                np.frombuffer(buffer, dtype) for buffer in totals[name].to_pylist()
            ).tobytes()
        ]
        for name, dtype in [("measured", np.float64), ("state", np.float32)]
    }
    return pa.table({"shard": totals["shard"][:1], **sums})


def _tree_sum(totals: DataFrame, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    group_size = _AVERAGING_FAN_IN
    while group_size < n_shards:
        totals = totals.groupBy(floor(col("shard") / group_size)).applyInArrow(
            _sum_shard_totals, _SHARD_TOTALS_SCHEMA
        )
        group_size *= _AVERAGING_FAN_IN
    (grand_total,) = _sum_shard_totals(totals.toArrow()).to_pylist()
    return np.frombuffer(grand_total["measured"]), np.frombuffer(
        grand_total["state"], np.float32
    )


def _shard_samples(samples: DataFrame, schedule: Schedule) -> list[DataFrame]:
    """Return one DataFrame per round, hash-partitioned so that every shard has an even mix of symbols and days."""
    hashed = samples.select("x", "y", xxhash64("symbol", "day").alias("lot"))
    round_dfs = (
        hashed.where(pmod("lot", schedule.rounds) == round_index)
        for round_index in range(schedule.rounds)
    )
    return [
        checkpoint_dataframe(
            df.repartition(schedule.shards, "lot").sortWithinPartitions("lot")
        )
        for df in round_dfs
    ]


def train_network(
    samples: DataFrame,
    layers: Sequence[Layer],
    adam: Adam = Adam(),
    seed: int = 0,
    shard_samples: int | None = None,
) -> Iterator[Epoch]:
    """Train on all samples, yielding epochs for as long as the caller iterates. Empty input yields nothing.

    Each epoch's training jobs also evaluate the previous epoch's network, so an epoch takes one scan. The
    :class:`Schedule` is derived from the sample and weight counts, so the model does not depend on the cluster.
    """
    n_samples = samples.count()
    if not n_samples:
        return
    network = Network.untrained(layers, seed)
    state = np.pad(network.weights[None], [(0, 2), (0, 0)])
    n_steps = 0
    schedule = Schedule.of(n_samples, state.nbytes, shard_samples)
    round_dfs = _shard_samples(samples, schedule)
    for epoch in itertools.count():
        error_sums = np.zeros(2)
        for round_index, round_df in enumerate(round_dfs):
            # Broadcast the weights: capturing them in the closure would leave a copy per round on the driver's disk.
            broadcast_state = samples.sparkSession.sparkContext.broadcast(
                (network.weights, state)
            )
            try:
                round_state = _RoundState(
                    network.layers,
                    broadcast_state,
                    n_steps,
                    adam,
                    (seed, epoch, round_index),
                )
                metrics, state_sum = _tree_sum(
                    round_df.mapInArrow(round_state.train, _SHARD_TOTALS_SCHEMA),
                    schedule.shards,
                )
            finally:
                broadcast_state.destroy()
            if n_seen := float(metrics[0]):
                state = state_sum.reshape(state.shape) / n_seen
                error_sums = error_sums + metrics[1:]
                n_steps += math.ceil(n_seen / (schedule.shards * adam.batch_size))
        if epoch:
            yield Epoch(
                SequenceModel(network.to_bytes()), *map(float, error_sums / n_samples)
            )
        network = replace(network, weights=state[0])
