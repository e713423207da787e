"""A single MLlib regressor trained on the pooled windows of all symbols."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, expr

from tickmood.functions.labels import seeded_uniform
from tickmood.models.features import (
    LAST_VALUE,
    NEXT_STEP,
    STEPS,
    VOLATILITY,
    as_array,
    relative,
)
from tickmood.models.linear import CANDIDATES, LinearModel
from tickmood.workspace import checkpoint_dataframe

VALIDATION_SHARE = 0.1


def random_forest(seed: int = 0) -> Estimator:
    """Create a random forest that trains all its trees in the same few passes, without bootstrap sampling."""
    return RandomForestRegressor(
        numTrees=12,
        maxDepth=6,
        minInstancesPerNode=10,
        featureSubsetStrategy="4",
        bootstrap=False,
        seed=seed,
    )


def boosted_trees(max_trees: int = 100, seed: int = 0) -> Estimator:
    """Create a GBT regressor with early stopping on the validation set. Each tree takes several passes."""
    return GBTRegressor(
        maxIter=max_trees, maxDepth=4, validationIndicatorCol="validates", seed=seed
    )


def _with_features(samples: DataFrame) -> DataFrame:
    """Add ``volatility`` and ``features``: differences normalized by volatility to be comparable across symbols."""
    features = array_to_vector(expr(as_array([relative(step) for step in STEPS])))
    return samples.withColumn("volatility", expr(VOLATILITY)).withColumn(
        "features", features
    )


@dataclass(frozen=True)
class PooledModel:
    """A fitted regressor whose features come only from the window, not from the symbol or the day."""

    kind: ClassVar[str] = "pooled"
    regressor: PipelineModel

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``predicted_y``, the prediction for ``x``."""
        predicted = expr(f"{LAST_VALUE} + volatility * prediction")
        scored = self.regressor.transform(_with_features(samples))
        return scored.select(*samples.columns, predicted.alias("predicted_y"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.regressor.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PooledModel:
        """Load a saved model."""
        return cls(PipelineModel.load(path))


def fit_pooled(
    samples: DataFrame, estimator: Estimator | None = None
) -> PooledModel | LinearModel:
    """Fit any MLlib regressor that supports sample weights, a random forest by default.

    Weighting by the squared volatility makes the loss the squared error in scaled units. If every window
    is constant, there is no training data and the last-value model is returned.
    """
    nonconstant_samples = _with_features(samples).where(col("volatility") > 0)
    train_df = checkpoint_dataframe(
        nonconstant_samples.select(
            "features",
            expr(relative(NEXT_STEP)).alias("label"),
            F.pow("volatility", 2).alias("weight"),
            (
                seeded_uniform(concat_ws(":", "symbol", "day"), 0) < VALIDATION_SHARE
            ).alias("validates"),
        )
    )
    (mean_weight,) = train_df.agg(avg("weight")).first()
    if not mean_weight:
        return CANDIDATES["last"]
    estimator = estimator or random_forest()
    weighted_df = train_df.withColumn("weight", col("weight") / mean_weight)
    return PooledModel(
        PipelineModel(
            [estimator.fit(weighted_df, {estimator.getParam("weightCol"): "weight"})]
        )
    )
