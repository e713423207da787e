"""Queries for training run logs and per-symbol model promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from tickmood import schemas
from tickmood.models.registry import Registry
from tickmood.operators.runs import numbered_runs, promotions
from tickmood.plans.price_training import (
    evaluate_candidates,
    promote_best,
    promote_candidates,
)
from tickmood.plans.scoring import score_with_promoted
from tickmood.queries.defaults import PROMOTION_DAY
from tickmood.queries.series import load_history_series
from tickmood.sources.journal import Journal
from tickmood.sources.tables import load_table
from tickmood.workspace import new_scratch_path


def create_registry_from_logs(spark: SparkSession, data_dir: str) -> Registry:
    """Create a model registry seeded with a copy of the existing training logs."""
    registry = Registry(spark, new_scratch_path(spark, "registry"))
    registry.log.append(load_table(spark, data_dir, "run_log"), "earlier-runs")
    return registry


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training logs, write them to a runs table and return its contents."""
    table = Journal(spark, new_scratch_path(spark, "runs"), schemas.RUNS_SCHEMA)
    table.replace(numbered_runs(load_table(spark, data_dir, "run_log")))
    return table.read()


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each symbol's best logged run and return it with the model path from its updated registry pointer."""
    registry = create_registry_from_logs(spark, data_dir)
    best_runs = promote_best(registry).drop("model_path")
    promoted_runs = best_runs.join(registry.pointers.read(), "symbol")
    return promoted_runs.select(
        "symbol", "line_id", "model_path", "scaler_path", "rmse", "n_runs"
    )


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promoted run with its predecessor's RMSE and the number of challenger runs it outlasted."""
    return promotions(load_table(spark, data_dir, "run_log"))


def record_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the candidate models' backtests, retry the append to exercise idempotency, and return all logged runs."""
    registry = create_registry_from_logs(spark, data_dir)
    path_columns = {
        f"{artifact}_path": format_string(f"models/%s.{artifact}", "model")
        for artifact in ("model", "scaler")
    }
    runs = evaluate_candidates(load_history_series(spark, data_dir)).withColumns(
        {"run_date": lit(PROMOTION_DAY), **path_columns}
    )
    for _attempt in range(2):
        registry.log_runs(runs, f"backtest-{PROMOTION_DAY}", col("place"))
    return (
        numbered_runs(registry.log.read())
        .select(*schemas.column_names(schemas.RUNS_SCHEMA))
        .drop("line_id")
    )


def serve_promoted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a forecast for each bar message using the candidate model with the best backtest for its symbol."""
    scratch_dir = new_scratch_path(spark, "serving")
    registry = Registry(spark, f"{scratch_dir}/registry")
    promote_candidates(load_history_series(spark, data_dir), registry)
    messages = load_table(spark, data_dir, "bar_messages")
    scored = score_with_promoted(
        messages, registry.serving(), f"{scratch_dir}/unserved"
    )
    return scored.select(
        "msg_id", "symbol", "bar_time", "model", "predicted_price", "prediction_time"
    )
