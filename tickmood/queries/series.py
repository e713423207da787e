"""Queries that prepare training samples from daily price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmood import schemas
from tickmood.functions.numbers import scale, unscale
from tickmood.models.linear import CANDIDATES
from tickmood.operators.series import (
    TRAIN,
    archive_series,
    day_runs,
    fit_scalers,
    history_series,
    filter_split,
    keep_long_runs,
    retraining_samples,
    training_samples,
    with_split,
)
from tickmood.operators.windows import forecast_recursively
from tickmood.plans.price_training import evaluate_candidates
from tickmood.queries.defaults import DEPLOYED_MODEL
from tickmood.sources.tables import load_table
from tickmood.workspace import checkpoint_dataframe, new_scratch_path


def load_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily closing prices from the price history files."""
    return history_series(load_table(spark, data_dir, "price_history"))


def load_archive_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last price per symbol and day from the archive."""
    return archive_series(load_table(spark, data_dir, "archive_lines"))


def archive_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's runs of consecutive days in the archive and flag those long enough for retraining."""
    return day_runs(load_archive_series(spark, data_dir))


def continuous_training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived daily prices that belong to runs of at least 90 consecutive days."""
    return keep_long_runs(load_archive_series(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a chronological 75/25 train/test split to each symbol's daily closing prices."""
    split_series = with_split(load_history_series(spark, data_dir))
    return split_series.select(
        "symbol",
        "day",
        col("price").alias("close_price"),
        "rank_fraction",
        "split",
        "pos",
    )


def scale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and unscale closing prices with saved min-max scalers, one fitted on all rows and one on the train split."""
    scratch_dir = new_scratch_path(spark, "scalers")
    series = checkpoint_dataframe(
        with_split(load_history_series(spark, data_dir)).select(
            "symbol", "day", "price", "split"
        )
    )

    def fit_and_save_scalers(name: str, df: DataFrame) -> DataFrame:
        fit_scalers(df).write.parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(schemas.SCALERS_SCHEMA).parquet(
            f"{scratch_dir}/{name}"
        )

    with_train_scalers = series.join(
        fit_and_save_scalers("train", filter_split(series, TRAIN)), "symbol"
    )
    train_scaled = with_train_scalers.withColumn("train_scaled", scale("price")).drop(
        "low", "high"
    )
    scaled = train_scaled.join(
        fit_and_save_scalers("all", series), "symbol"
    ).withColumn("scaled", scale("price"))
    restored = scaled.withColumn("restored", unscale("scaled")).withColumnRenamed(
        "price", "close_price"
    )
    return restored.select(
        "symbol",
        "day",
        "close_price",
        "low",
        "high",
        "scaled",
        "restored",
        "train_scaled",
    )


def lag_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples per symbol and split, with seven scaled closing prices as features and the next as the target."""
    return training_samples(load_history_series(spark, data_dir)).select(
        "symbol", "day", "split", "x", "y"
    )


def retraining_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retraining samples from the archive's long runs of consecutive days; no window spans a date gap."""
    return retraining_samples(load_archive_series(spark, data_dir)).select(
        "symbol", "day", "split", "x", "y", "price"
    )


def evaluate_fixed_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE for the candidate models on each symbol's test split."""
    metrics = evaluate_candidates(load_history_series(spark, data_dir))
    return metrics.select(
        "symbol", "model", "n_windows", "train_samples", "rmse", "mae"
    )


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days ahead by applying the deployed one-step model recursively, and join the actual closes."""
    return forecast_recursively(
        load_history_series(spark, data_dir), CANDIDATES[DEPLOYED_MODEL].weights
    )
