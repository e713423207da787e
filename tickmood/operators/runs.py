"""Format and parse training logs and select the best run. Each symbol has its own log, with one line per run.

Line format: ``Date: <day>, Model: <path>, Scaler: <path>, [Train Samples: <n>, ]RMSE: <x>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    format_string,
    get,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
)

from tickmood.functions.columns import ColumnOrName, first_row
from tickmood.functions.numbers import format_decimal
from tickmood.functions.times import DAY_PATTERN
from tickmood.operators.ordering import (
    running_min,
    trailing_values,
    running_count,
    with_running_aggregates,
)

RMSE_PLACES = 2


def logged_rmse(rmse: ColumnOrName) -> Column:
    """Round an RMSE to the precision stored in the log. Runs are compared at this precision."""
    return F.round(rmse, RMSE_PLACES)


def log_line() -> Column:
    """Format ``run_date``, ``model_path``, ``scaler_path``, ``train_samples`` and ``rmse`` as a log line."""
    return format_string(
        "Date: %s, Model: %s, Scaler: %s, Train Samples: %s, RMSE: %s",
        col("run_date").cast("string"),
        "model_path",
        "scaler_path",
        "train_samples",
        format_decimal(logged_rmse("rmse"), RMSE_PLACES),
    )


def parse_runs(log: DataFrame) -> DataFrame:
    """Parse log lines that contain an RMSE into runs. Other fields are null if missing or malformed."""

    def extract_field(pattern: str) -> Column:
        return nullif(regexp_extract("line", pattern, 1), lit(""))

    date_strings = regexp_extract_all("line", lit(f"Date: ({DAY_PATTERN})"))
    valid_dates = array_compact(
        transform(date_strings, lambda date_string: date_string.try_cast("date"))
    )
    return log.where(col("line").rlike("RMSE: [0-9]")).select(
        "line_id",
        "symbol",
        get(valid_dates, 0).alias("run_date"),
        extract_field("Model: ([^,]+),").alias("model_path"),
        extract_field("Scaler: ([^,]+),").alias("scaler_path"),
        extract_field("Train Samples: ([0-9]+)")
        .try_cast("bigint")
        .alias("train_samples"),
        extract_field(r"RMSE: ([0-9]+(?:\.[0-9]+)?)").cast("double").alias("rmse"),
    )


def numbered_runs(log: DataFrame) -> DataFrame:
    """Parse runs and add ``run_seq``, a 1-based sequence number per symbol."""
    runs = with_running_aggregates(
        parse_runs(log), ["symbol"], ["line_id"], run_seq=running_count()
    )
    return runs.withColumn("run_seq", col("run_seq").cast("int"))


def servable_runs(log: DataFrame) -> DataFrame:
    """Return the runs that have a model path and are therefore eligible for promotion."""
    return parse_runs(log).where(isnotnull("model_path"))


def best_runs(log: DataFrame) -> DataFrame:
    """Return each symbol's servable run with the lowest RMSE, plus ``n_runs``. The earliest run wins ties."""
    best_run = first_row(
        "rmse", "line_id", "run_date", "model_path", "scaler_path"
    ).alias("best")
    best_per_symbol = (
        servable_runs(log).groupBy("symbol").agg(best_run, count("*").alias("n_runs"))
    )
    return best_per_symbol.select("symbol", "best.*", "n_runs")


def promotions(log: DataFrame) -> DataFrame:
    """Return runs that set a new best RMSE for their symbol, with the previous RMSE, successor and challenger count."""
    runs = with_running_aggregates(
        servable_runs(log).select("line_id", "symbol", "model_path", "rmse"),
        ["symbol"],
        ["line_id"],
        place=running_count(),
        best=running_min(struct("rmse", "line_id")),
    )
    promoted = runs.where(col("best.line_id") == col("line_id")).drop("best")
    # Append a sentinel row per symbol so the current model is emitted the same way as superseded ones.
    sentinels = runs.groupBy("symbol").agg((F.max("place") + 1).alias("place"))
    transitions = with_running_aggregates(
        promoted.unionByName(sentinels, allowMissingColumns=True),
        ["symbol"],
        ["place"],
        reigns=trailing_values(struct("line_id", "model_path", "rmse", "place"), 3),
    )
    superseded, predecessor = (
        try_element_at("reigns", lit(index)) for index in (-2, -3)
    )
    return transitions.where(superseded.isNotNull()).select(
        superseded["line_id"].alias("line_id"),
        "symbol",
        superseded["model_path"].alias("model_path"),
        superseded["rmse"].alias("rmse"),
        predecessor["rmse"].alias("previous_rmse"),
        col("line_id").alias("replaced_by"),
        (col("place") - superseded["place"] - 1).alias("n_challengers"),
    )
