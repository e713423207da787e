"""Tests for saving, promoting and serving trained models through the registry, including failure cases."""

import itertools
import json
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.awkward import LEXICON
from tests.building import make_bar_message, make_df
from tests.comparing import records, rows
from tickmood import schemas
from tickmood.models.bundle import Bundle
from tickmood.models.linear import CANDIDATES, LinearModel, descend
from tickmood.models.network import Layer, Network
from tickmood.models.recurrent import SequenceModel
from tickmood.models.registry import Registry, artifact_path
from tickmood.plans.scoring import score_with_promoted

RUN_DATE = date(2025, 3, 1)
PRICES = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0]


@pytest.fixture
def registry(spark, work):
    return Registry(spark, f"{work}/registry")


def make_windows_df(*symbols):
    return make_df(
        "symbol string, prices array<double>", *((symbol, PRICES) for symbol in symbols)
    )


def pointers(**runs_by_symbol):
    return make_df("symbol string, run string", *runs_by_symbol.items()).withColumn(
        "model_path", artifact_path(col("run"), "model")
    )


def fit_trend_stub(samples):
    return CANDIDATES["trend"]


def raise_cluster_error(*args):
    raise OSError("lost the cluster")


def test_serving_uses_per_symbol_model_and_falls_back_to_default(either_join, registry):
    untrained_model = SequenceModel(
        Network.untrained([Layer("lstm", 2), Layer("linear", 1)]).to_bytes()
    )
    scalers_df = make_df(
        schemas.SCALERS_SCHEMA, ("SCALED", 0.0, 10.0), ("NETWORK", 0.0, 8.0)
    )
    registry.save("trend", Bundle(CANDIDATES["trend"]))
    registry.save(
        "scaled",
        Bundle(LinearModel(CANDIDATES["last"].weights, intercept=0.5), scalers_df),
    )
    registry.save("network", Bundle(untrained_model, scalers_df))
    registry.point(pointers(PLAIN="trend", SCALED="scaled", NETWORK="network"))
    expected_per_symbol = [
        ("NETWORK", "network", 8.0),
        ("PLAIN", "trend", 10.0),
        ("SCALED", "scaled", 13.0),
    ]
    windows_df = make_windows_df("NETWORK", "PLAIN", "SCALED", "UNKNOWN")
    columns = ("symbol", "model", "predicted_price")
    assert rows(registry.serving().forecast(windows_df), *columns) == [
        *expected_per_symbol,
        ("UNKNOWN", None, None),
    ]
    with pytest.raises(LookupError, match="UNKNOWN"):
        registry.current_model("UNKNOWN")

    registry.deploy("last", Bundle(CANDIDATES["last"]))
    assert rows(registry.serving().forecast(windows_df), *columns) == [
        *expected_per_symbol,
        ("UNKNOWN", "last", 8.0),
    ]
    assert [registry.current_model(symbol) for symbol in ("PLAIN", "UNKNOWN")] == [
        "models/trend/model#PLAIN",
        "models/last/model",
    ]


def test_symbols_with_bars_but_no_model_are_reported(spark, registry, work):
    registry.save("last", Bundle(CANDIDATES["last"]))
    registry.point(pointers(A="last"))
    messages_df = make_df(
        schemas.MESSAGES_SCHEMA,
        *(
            make_bar_message(n, symbol, n)
            for n, symbol in enumerate("A" * 7 + "B" * 7 + "C")
        ),
    )
    assert rows(
        score_with_promoted(messages_df, registry.serving(), f"{work}/unserved"),
        "symbol",
    ) == [("A",)]
    assert rows(spark.read.parquet(f"{work}/unserved"), "symbol", "n_bars") == [
        ("B", 7),
        ("C", 1),
    ]


def test_serving_raises_when_pointer_or_model_is_missing(registry):
    with pytest.raises(LookupError, match="no model has been promoted"):
        registry.serving()
    registry.point(make_df(schemas.POINTERS_SCHEMA, ("A", "old/gone.model")))
    with pytest.raises(FileNotFoundError, match="old/gone.model"):
        registry.serving()


def test_save_does_not_overwrite_existing_bundle(spark, work):
    Bundle(CANDIDATES["decay"]).save(spark, f"{work}/bundle")
    with pytest.raises(FileExistsError):
        Bundle(CANDIDATES["last"]).save(spark, f"{work}/bundle")
    assert Bundle.load(spark, f"{work}/bundle").model == CANDIDATES["decay"]


@pytest.mark.parametrize(
    ("present", "missing"), [("model", "scaler"), ("scaler", "model")]
)
def test_load_rejects_incomplete_bundle(spark, work, present, missing):
    Path(work, "bundle.json").write_text(json.dumps({"kind": "linear", "scaled": True}))
    Path(work, present).mkdir()
    with pytest.raises(FileNotFoundError, match=f"has no {missing}"):
        Bundle.load(spark, work)
