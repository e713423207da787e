"""Per-symbol least-squares models, all fitted in one pass.

Spark aggregates each symbol's cross products, the sufficient statistics for least squares, and tasks solve
the resulting small systems in batches of thousands. The fitted models are stored in a DataFrame, so they
scale to any number of symbols.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, posexplode, when

from tickmood import schemas
from tickmood.functions.numbers import element_terms, weighted_sum
from tickmood.models.features import (
    NONLINEAR_TERMS,
    LINEAR_BASIS,
    NEXT_STEP,
    STEPS,
    WINDOW_VALUES,
    VOLATILITY,
    as_array,
    as_window_model,
)
from tickmood.operators.lookup import lookup
from tickmood.workspace import checkpoint_dataframe, register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class SymbolModels:
    """Per-symbol coefficients: window ``weights``, an ``intercept``, and ``bends`` for any nonlinear terms."""

    kind: ClassVar[str] = "per_symbol"
    coefficients: DataFrame

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``predicted_y``, the prediction for ``x``; null for a symbol without a model."""
        joined = lookup(samples, self.coefficients, ["symbol"]).withColumn(
            "volatility", expr(VOLATILITY)
        )
        linear = weighted_sum(
            WINDOW_VALUES, element_terms("weights", len(WINDOW_VALUES))
        )
        nonlinear = when(isnull("bends"), 0.0).otherwise(
            weighted_sum(NONLINEAR_TERMS, element_terms("bends", len(NONLINEAR_TERMS)))
        )
        return joined.select(
            *samples.columns,
            (col("intercept") + linear + nonlinear).alias("predicted_y"),
        )

    def coefficients_for(self, symbols: DataFrame) -> DataFrame:
        """Return the coefficients for the given symbols."""
        return self.coefficients.join(symbols, "symbol", "left_semi")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models to a new directory."""
        self.coefficients.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SymbolModels:
        """Load saved models."""
        return cls(spark.read.schema(schemas.COEFFICIENTS_SCHEMA).parquet(path))


def fit_symbol_models(
    samples: DataFrame, curved: bool = False, pooling: float = 0.0
) -> SymbolModels:
    """Fit a least-squares model for each symbol.

    ``curved`` adds saturating nonlinear terms. With ``pooling`` set to 0, each model is the exact
    least-squares fit of its own symbol. A positive value shrinks it towards the pooled fit of all symbols,
    with a prior weight of that many samples, which stabilizes short series. These regularized models
    ignore the price level, whose effect does not generalize to other symbols or later months.
    """
    basis = [*STEPS, "0D", "0D"] if pooling else LINEAR_BASIS
    terms = [*basis, *(NONLINEAR_TERMS if curved else []), NEXT_STEP]
    moments = _cross_products(samples, terms)
    pooled_coefs, n_linear = np.zeros(len(terms) - 1), len(LINEAR_BASIS)
    if pooling:
        moments = checkpoint_dataframe(moments)
        if pooled_sums := sorted(
            moments.select(posexplode("sums")).groupBy("pos").sum("col").collect()
        ):
            pooled_coefs = _solve_ridge(
                np.array([[total for _, total in pooled_sums]]),
                np.zeros(1),
                pooled_coefs,
            )[0]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                batch["sums"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            coefs = _solve_ridge(sums, pooling / batch["n"].to_numpy(), pooled_coefs)
            weights, intercepts = as_window_model(coefs[:, :n_linear])
            nonlinear_coefs = (
                coefs[:, n_linear:].tolist()
                if curved
                else pa.nulls(len(batch), pa.list_(pa.float64()))
            )
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "weights": weights.tolist(),
                    "intercept": intercepts,
                    "bends": nonlinear_coefs,
                }
            )

    return SymbolModels(
        checkpoint_dataframe(
            moments.mapInArrow(solve_batches, schemas.COEFFICIENTS_SCHEMA)
        )
    )


def _cross_products(samples: DataFrame, terms: list[str]) -> DataFrame:
    """Aggregate each symbol's sample count ``n`` and ``sums`` of pairwise term products (upper triangle only)."""
    term_cols = [f"term_{index}" for index in range(len(terms))]
    terms_df = (
        samples.withColumn("volatility", expr(VOLATILITY))
        .selectExpr("symbol", *terms)
        .toDF("symbol", *term_cols)
    )
    sum_exprs = [
        f"sum({left} * {right})"
        for left, right in itertools.combinations_with_replacement(term_cols, 2)
    ]
    return terms_df.groupBy("symbol").agg(
        count("*").alias("n"), expr(as_array(sum_exprs)).alias("sums")
    )


def _solve_ridge(
    cross_products: np.ndarray, penalty: np.ndarray, prior_coefs: np.ndarray
) -> np.ndarray:
    """Solve one ridge system per row of upper-triangle sums, where the last term is the target.

    The pseudo-inverse handles singular systems, such as those of constant or very short series.
    """
    n_features = len(prior_coefs)
    rows, columns = np.triu_indices(n_features + 1)
    moments = np.zeros((len(cross_products), n_features + 1, n_features + 1))
    moments[:, rows, columns] = moments[:, columns, rows] = np.nan_to_num(
        cross_products, posinf=0, neginf=0
    )
    gram = moments[:, :n_features, :n_features]
    xty = moments[:, :n_features, n_features]
    norms = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
    scales = np.where(norms > 1e-12, norms, np.inf)
    system = gram / scales[:, :, None] / scales[:, None, :] + penalty[
        :, None, None
    ] * np.eye(n_features)
    residual = (xty - gram @ prior_coefs) / scales
    return (
        prior_coefs
        + (np.linalg.pinv(system, 1e-13, hermitian=True) @ residual[:, :, None])[
            :, :, 0
        ]
        / scales
    )
