"""A linear model shared by all symbols, either predefined or fitted by gradient descent."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickmood.functions.numbers import element_terms, weighted_sum
from tickmood.models.features import LINEAR_BASIS, NEXT_STEP, as_window_model
from tickmood.models.stopping import Epoch
from tickmood.sources import files


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``intercept`` plus the dot product of the window and ``weights``, ordered oldest first."""

    kind: ClassVar[str] = "linear"
    weights: tuple[float, ...]
    intercept: float = 0.0

    def of(self, window_col: str) -> Column:
        """Build the prediction expression for a window column."""
        return (
            weighted_sum(element_terms(window_col, len(self.weights)), self.weights)
            + self.intercept
        )

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``predicted_y``, the prediction for ``x``."""
        return samples.withColumn("predicted_y", self.of("x"))

    def coefficients_for(self, symbols: DataFrame) -> DataFrame:
        """Return a row with this model's coefficients for each of ``symbols``."""
        return symbols.select(
            "symbol",
            lit(list(self.weights)).cast("array<double>").alias("weights"),
            lit(float(self.intercept)).alias("intercept"),
            lit(None).cast("array<double>").alias("bends"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        files.write_json(
            spark,
            f"{path}/weights.json",
            {"weights": self.weights, "intercept": self.intercept},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model."""
        saved = files.read_json(spark, f"{path}/weights.json")
        return cls(tuple(saved["weights"]), saved["intercept"])


# Predefined models for unscaled prices, in order of preference.
CANDIDATES = {
    "decay": LinearModel(tuple(weight / 64 for weight in (1, 1, 2, 4, 8, 16, 32))),
    "last": LinearModel((0, 0, 0, 0, 0, 0, 1)),
    "trend": LinearModel((0, 0, 0, 0, 0, -1, 2)),
}


def descend(samples: DataFrame) -> Iterator[Epoch]:
    """Yield gradient descent epochs, starting from the last-value forecast. Empty input yields nothing.

    Each epoch runs one aggregation for the errors and the gradient, so checkpoint samples that are expensive
    to recompute. Step sizes follow Barzilai and Borwein (1988), which converges in few epochs but may
    temporarily increase the loss.
    """
    mean_square_exprs = (f"avg({term} * {term})" for term in LINEAR_BASIS)
    ((n_samples, *mean_squares),) = samples.selectExpr(
        "count(*)", *mean_square_exprs
    ).collect()
    if not n_samples:
        return
    n_features = len(LINEAR_BASIS)
    scales = np.array([mean_square**0.5 or 1.0 for mean_square in mean_squares])
    agg_exprs = [
        "avg(error * error)",
        "avg(abs(error))",
        *(f"avg(error * {term})" for term in LINEAR_BASIS),
    ]

    def evaluate(params: np.ndarray) -> tuple[Epoch, np.ndarray]:
        errors = samples.withColumn(
            "error", weighted_sum(LINEAR_BASIS, params / scales) - expr(NEXT_STEP)
        )
        ((loss, mae, *raw_grad),) = errors.selectExpr(*agg_exprs).collect()
        weights, intercept = as_window_model(params / scales)
        return (
            Epoch(LinearModel(tuple(weights.tolist()), float(intercept)), loss, mae),
            np.array(raw_grad) / scales,
        )

    # Features are scaled to unit RMS, so the first step cannot overshoot.
    params, step_size = np.zeros(n_features), 1 / n_features
    _, gradient = evaluate(params)
    while True:
        update = -step_size * gradient
        params = params + update
        epoch, new_gradient = evaluate(params)
        grad_diff = new_gradient - gradient
        gradient = new_gradient
        yield epoch
        # Near the optimum, rounding error can make the curvature estimate non-positive.
        step_size = (
            (update @ grad_diff) / (grad_diff @ grad_diff)
            if update @ grad_diff > 0 and grad_diff @ grad_diff > 0
            else 1 / n_features
        )
