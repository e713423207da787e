"""Tests for the recurrent networks: numerical correctness, distributed training and imported models."""

import dataclasses
import itertools
import struct
import threading
from pathlib import Path

import numpy as np
import pytest

from tests.building import make_df, make_series_df, make_wave_prices
from tests.comparing import records, rows
from tickmood.models import recurrent
from tickmood.models.network import Layer, Network
from tickmood.models.recurrent import ARCHITECTURES, SequenceModel, train_network
from tickmood.operators.series import training_samples
from tickmood.sources import files


@pytest.mark.parametrize("relative", [False, True])
@pytest.mark.parametrize("kind", ["simple", "lstm", "bilstm"])
def test_gradients_equal_finite_differences(kind, relative):
    rng = np.random.default_rng(0)
    layers = (
        Layer(kind, 3, sequences=True),
        Layer(kind, 2),
        Layer("relu", 4),
        Layer("linear", 1),
    )
    network = Network(
        layers, rng.normal(size=Network.untrained(layers).weights.size), relative
    )
    windows = rng.normal(size=(5, 7))
    grad_output = rng.normal(size=5)

    def objective(delta):
        return (
            dataclasses.replace(network, weights=network.weights + delta).run(windows)[
                0
            ]
            @ grad_output
        )

    expected = [
        (objective(delta) - objective(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(network.weights.size)
    ]
    assert np.count_nonzero(expected) > len(expected) / 2
    assert network.run(windows)[1](grad_output) == pytest.approx(expected, abs=1e-6)


def test_architectures_have_expected_weight_counts_and_initially_predict_last_value():
    networks = {
        name: Network.untrained(layers) for name, layers in ARCHITECTURES.items()
    }
    assert {name: network.weights.size for name, network in networks.items()} == {
        "stacked": 42_465,
        "bidirectional": 208_769,
    }
    assert networks["stacked"].run(np.array([[1.0, 3, 2, 5, 4, 7, 6]]))[0] == [6]


def test_from_bytes_rejects_wrong_weight_count():
    with pytest.raises(ValueError, match="need 2 weights"):
        Network.from_bytes(Network((Layer("linear", 1),), np.zeros(3)).to_bytes())


def test_sharded_training_reduces_loss_and_reports_accurate_metrics():
    samples_df = training_samples(
        make_series_df(A=make_wave_prices(900), B=make_wave_prices(900, period=15))
    )
    layers = [Layer("lstm", 4), Layer("linear", 1)]
    epochs = train_network(
        samples_df, layers, recurrent.Adam(8, learning_rate=0.02), shard_samples=100
    )
    first_epoch, _, last_epoch = itertools.islice(epochs, 3)
    errors = np.array(
        [
            row["predicted_y"] - row["y"]
            for row in records(last_epoch.model.predict(samples_df))
        ]
    )
    assert (last_epoch.loss, last_epoch.mae) == pytest.approx(
        (np.mean(errors**2), np.mean(abs(errors))), rel=1e-4
    )
    assert last_epoch.loss < first_epoch.loss / 2


@pytest.mark.parametrize("shard_samples", [None, 80], ids=["one round", "two rounds"])
def test_trained_network_is_independent_of_parallelism(
    spark, monkeypatch, shard_samples
):
    def train_one_epoch(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        samples_df = training_samples(
            make_series_df(A=make_wave_prices(1500))
        ).repartition(parallelism)
        return next(
            train_network(
                samples_df,
                [Layer("lstm", 2), Layer("linear", 1)],
                shard_samples=shard_samples,
            )
        )

    monkeypatch.setattr(recurrent, "_AVERAGING_FAN_IN", 3)
    serial_epoch = train_one_epoch(1)
    parallel_epoch = train_one_epoch(5)
    assert serial_epoch.loss == parallel_epoch.loss
    assert np.array_equal(
        *(
            Network.from_bytes(epoch.model.content).weights
            for epoch in (serial_epoch, parallel_epoch)
        )
    )


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_state_transferred_per_epoch_is_at_most_half_of_input_size(architecture):
    state_bytes = 3 * Network.untrained(ARCHITECTURES[architecture]).weights.nbytes
    for n_samples in (10**6, 10**7, 10**9):
        schedule = recurrent.Schedule.of(n_samples, state_bytes)
        assert schedule.rounds * schedule.shards * state_bytes <= n_samples * 8 * 8 / 2
        assert schedule.shards >= 8 and (schedule.rounds > 1 or n_samples < 10**7)
    assert [
        recurrent.Schedule.of(n_samples, state_bytes).shards
        for n_samples in (1, 3000, 50_000)
    ] == [1, 3, 8]


def test_single_shard_training_matches_reference_adam_across_epochs():
    samples_df = training_samples(make_series_df(A=make_wave_prices(30)))
    layers = [Layer("lstm", 2), Layer("linear", 1)]
    windows, targets = (np.array(column) for column in zip(*rows(samples_df, "x", "y")))
    network = Network.untrained(layers)
    first_moment = 0
    second_moment = 0
    for step, epoch in enumerate(
        itertools.islice(train_network(samples_df, layers), 3), 1
    ):
        predictions, backward = network.run(windows)
        gradient = backward(2 * (predictions - targets) / len(targets))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        network.weights[:] -= (
            0.001
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
            * first_moment
            / (second_moment**0.5 + 1e-10)
        )
        assert Network.from_bytes(epoch.model.content).weights == pytest.approx(
            network.weights, abs=2e-6
        )


def test_adam_updates_every_weight_of_a_large_network():
    gradient = np.random.default_rng(0).choice([-2.0, 3.0], 50_000)
    recurrent.Adam().step(state := np.zeros((3, len(gradient))), gradient, 1)
    assert np.allclose(
        state, [-0.001 * np.sign(gradient), 0.1 * gradient, 0.001 * gradient**2]
    )


def test_training_rounds_do_not_leak_temp_weight_files(spark):
    def get_temp_dir_size():
        return sum(
            file.stat().st_size for file in Path(spark.sparkContext._temp_dir).iterdir()
        )

    initial_size = get_temp_dir_size()
    next(
        train_network(
            training_samples(make_series_df(A=make_wave_prices(30))),
            ARCHITECTURES["bidirectional"],
        )
    )
    assert get_temp_dir_size() <= initial_size


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values may be small integers, strings or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        content = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(content)) + content
        )

    return b"".join(encode_field(*field) for field in fields)


def build_doubled_mean_model():
    """Build a serialized ONNX model that returns twice the mean of a float window."""

    def encode_float_tensor_info(name):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
        )

    initializer = encode_protobuf((2, 1), (8, "two"), (9, struct.pack("<f", 2)))
    mean_node = encode_protobuf(
        (1, "window"),
        (2, "mean"),
        (4, "ReduceMean"),
        (5, encode_protobuf((1, "axes"), (8, 1), (20, 7))),
    )
    mul_node = encode_protobuf((1, "mean"), (1, "two"), (2, "next"), (4, "Mul"))
    graph = encode_protobuf(
        (1, mean_node),
        (1, mul_node),
        (2, "graph"),
        (5, initializer),
        (11, encode_float_tensor_info("window")),
        (12, encode_float_tensor_info("next")),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_sequence_model_loads_and_runs_onnx_file(spark, work):
    files.write_bytes(spark, f"{work}/network.onnx", build_doubled_mean_model())
    samples_df = make_df(
        "id int, x array<double>", (1, [1, 2, 3, 4, 5, 6, 7]), (2, [None] * 7)
    )
    predictions_df = SequenceModel.from_file(spark, f"{work}/network.onnx").predict(
        samples_df
    )
    assert rows(predictions_df, "id", "predicted_y") == [(1, 8.0), (2, None)]
