"""Bundle a forecaster with the scalers it was trained with, so they are saved and loaded together."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tickmood import schemas
from tickmood.functions.numbers import element_terms, scale, unscale
from tickmood.models.linear import LinearModel
from tickmood.models.per_symbol import SymbolModels
from tickmood.models.pooled import PooledModel
from tickmood.models.recurrent import SequenceModel
from tickmood.operators.lookup import lookup
from tickmood.operators.series import WINDOW_SIZE
from tickmood.operators.windows import HORIZON
from tickmood.sources import files

Forecaster = LinearModel | SymbolModels | PooledModel | SequenceModel
_FORECASTERS_BY_KIND = {
    forecaster.kind: forecaster
    for forecaster in (LinearModel, SymbolModels, PooledModel, SequenceModel)
}


@dataclass(frozen=True)
class Bundle:
    """A model and its per-symbol scalers (``low`` and ``high``). Without scalers, it uses unscaled prices.

    ``horizon`` is the forecast horizon, and ``settings`` holds the training configuration.
    """

    model: Forecaster
    scalers: DataFrame | None = None
    horizon: timedelta = HORIZON
    settings: dict | None = None

    def forecast(self, windows: DataFrame) -> DataFrame:
        """Add ``predicted_price`` for each row's ``prices``; null if its symbol has no scaler or model."""
        if self.scalers is None:
            samples = windows.withColumn("x", col("prices"))
            price = col("predicted_y")
        else:
            scaled = array(*map(scale, element_terms("prices", WINDOW_SIZE)))
            samples = lookup(windows, self.scalers, ["symbol"]).withColumn("x", scaled)
            price = unscale("predicted_y")
        return self.model.predict(samples).select(
            *windows.columns, price.alias("predicted_price")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and scalers atomically. Raises ``FileExistsError`` if a bundle exists at ``path``."""

        def write_bundle(folder: str) -> None:
            self.model.save(spark, f"{folder}/model")
            if self.scalers is not None:
                self.scalers.write.parquet(f"{folder}/scaler")
            metadata = {
                "kind": self.model.kind,
                "scaled": self.scalers is not None,
                "horizon_seconds": self.horizon.total_seconds(),
                "settings": self.settings,
            }
            files.write_json(spark, f"{folder}/bundle.json", metadata)

        files.publish_folder(spark, path, write_bundle)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load a saved bundle. Raises ``FileNotFoundError`` if the bundle, model or scaler is missing."""

        def require_path(name: str) -> str:
            if not files.exists(spark, f"{path}/{name}"):
                raise FileNotFoundError(f"the model bundle at {path} has no {name}")
            return f"{path}/{name}"

        metadata = files.read_json(spark, require_path("bundle.json"))
        scalers = (
            spark.read.schema(schemas.SCALERS_SCHEMA).parquet(require_path("scaler"))
            if metadata["scaled"]
            else None
        )
        horizon = timedelta(
            seconds=metadata.get("horizon_seconds", HORIZON.total_seconds())
        )
        return cls(
            _FORECASTERS_BY_KIND[metadata["kind"]].load(spark, require_path("model")),
            scalers,
            horizon,
            metadata.get("settings"),
        )
