"""Build daily price series and derive training samples from them.

A series has one ``price`` row per ``symbol`` and ``day``. Raw rows are aggregated to that grain first, so
every window partition is bounded by the number of days. The windows are partitioned by symbol and ordered
by day, which lets chained transformations share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    try_divide,
    when,
)

from tickmood.functions.columns import last_row
from tickmood.functions.numbers import is_finite, scale
from tickmood.functions.times import (
    to_local_date,
    parse_date_prefix,
    parse_local_timestamp,
)
from tickmood.operators.decoding import (
    ARCHIVED_PRICE_MEMBERS,
    OK,
    accepted,
    decode_archive_lines,
)

WINDOW_SIZE = 7
TRAIN_FRACTION = 0.75
MIN_RUN_DAYS = 90
TRAIN, TEST = "train", "test"


def day_order_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending day."""
    return Window.partitionBy("symbol").orderBy("day")


def _all_days_window() -> WindowSpec:
    return day_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def check_history(history: DataFrame) -> DataFrame:
    """Add ``day`` and a validation ``status`` to price history: ``ok``, ``bad_date`` or ``bad_close``."""
    status = (
        when(isnull("day"), "bad_date")
        .when(is_finite("close_price"), OK)
        .otherwise("bad_close")
    )
    return history.withColumn("day", parse_date_prefix("date_text")).withColumn(
        "status", status
    )


def history_closes(history: DataFrame) -> DataFrame:
    """Deduplicate price history to one close per symbol and day, treating later lines as corrections."""
    return (
        accepted(check_history(history))
        .groupBy("symbol", "day")
        .agg(
            max_by(parse_local_timestamp("date_text"), "line_id").alias("local_time"),
            max_by("close_price", "line_id").alias("close_price"),
            count("*").alias("n_lines"),
        )
    )


def history_series(history: DataFrame) -> DataFrame:
    """Build the daily closing price series from price history."""
    return history_closes(history).select(
        "symbol", "day", col("close_price").alias("price")
    )


def last_price_series(records: DataFrame, tiebreaker: str) -> DataFrame:
    """Return the latest finite price and its ``ts`` per symbol and UTC day. The highest ``tiebreaker`` wins ties."""
    valid = records.where(isnotnull("symbol") & isnotnull("ts") & is_finite("price"))
    daily = valid.groupBy("symbol", to_local_date("ts").alias("day")).agg(
        last_row("ts", tiebreaker, "price").alias("last")
    )
    return daily.select("symbol", "day", "last.ts", "last.price")


def archive_series(lines: DataFrame) -> DataFrame:
    """Build the daily last price series from archive lines, parsing only the required fields."""
    return last_price_series(
        accepted(decode_archive_lines(lines, ARCHIVED_PRICE_MEMBERS)), "line_id"
    )


def with_runs(series: DataFrame) -> DataFrame:
    """Add ``gap_days`` since the symbol's previous row and a 0-based ``run_id`` per run of consecutive days."""
    with_gaps = series.withColumn(
        "gap_days", datediff("day", lag("day").over(day_order_window()))
    )
    cumulative_window = day_order_window().rowsBetween(Window.unboundedPreceding, 0)
    return with_gaps.withColumn(
        "run_id", count_if(col("gap_days") > 1).over(cumulative_window).cast("int")
    )


def day_runs(series: DataFrame, min_days: int = MIN_RUN_DAYS) -> DataFrame:
    """Summarise each run of consecutive days: date range, length, preceding gap and whether it meets ``min_days``."""
    runs = (
        with_runs(series)
        .groupBy("symbol", "run_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            min_by("gap_days", "day").alias("gap_days"),
        )
    )
    return runs.withColumn("long_enough", col("n_days") >= min_days)


def keep_long_runs(series: DataFrame, min_days: int = MIN_RUN_DAYS) -> DataFrame:
    """Keep rows in runs of at least ``min_days`` consecutive days. ``run_id`` is assigned before filtering."""
    with_lengths = with_runs(series).withColumn(
        "n_days", count("*").over(Window.partitionBy("symbol", "run_id"))
    )
    return with_lengths.where(col("n_days") >= min_days).drop("gap_days", "n_days")


def with_split(series: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Split each symbol chronologically: day ``i`` of ``n`` is in the training set if ``i <= fraction * (n - 1)``.

    Adds ``rank_fraction``, ``split``, ``pos`` (the 0-based index within the split) and ``train_samples``
    (the symbol's number of training days).
    """
    index = col("_index")
    last_index = col("_last_index")
    n_train = col("train_samples")
    numbered = series.withColumns(
        {
            "_index": row_number().over(day_order_window()) - 1,
            "_last_index": count("*").over(_all_days_window()) - 1,
        }
    ).withColumn("train_samples", floor(last_index * fraction) + 1)
    return numbered.withColumns(
        {
            "rank_fraction": coalesce(try_divide(index, last_index), lit(0.0)),
            "split": when(index < n_train, TRAIN).otherwise(TEST),
            "pos": when(index < n_train, index).otherwise(index - n_train).cast("int"),
        }
    ).drop("_index", "_last_index")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(col("split") == split)


def fit_scalers(series: DataFrame) -> DataFrame:
    """Fit a min-max scaler per symbol: ``low`` and ``high`` are its minimum and maximum finite prices."""
    finite_prices = series.where(is_finite("price"))
    return finite_prices.groupBy("symbol").agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )


def with_scaled(series: DataFrame, train_only: bool = False) -> DataFrame:
    """Min-max scale prices per symbol, adding ``low``, ``high`` and ``scaled``.

    With ``train_only``, the range is fitted on the training split to prevent test data leakage.
    """
    fit_price = (
        when(col("split") == TRAIN, col("price")) if train_only else col("price")
    )
    with_range = series.withColumns(
        {
            "low": F.min(fit_price).over(_all_days_window()),
            "high": F.max(fit_price).over(_all_days_window()),
        }
    )
    return with_range.withColumn("scaled", scale("price"))


def lag_samples(
    series: DataFrame, value_col: str, unbroken: bool = False, size: int = WINDOW_SIZE
) -> DataFrame:
    """Build supervised samples from rows with at least ``size`` preceding rows in the same split.

    Adds ``x``, the lag features ordered oldest first, and ``y``, the current value. With ``unbroken``,
    samples that span a missing calendar day are dropped.
    """
    window = day_order_window()
    is_complete = col("pos") >= size
    if unbroken:
        is_complete &= datediff("day", lag("day", size).over(window)) == size
    lag_features = array(
        *(lag(value_col, offset).over(window) for offset in range(size, 0, -1))
    )
    samples = series.withColumns(
        {"x": lag_features, "y": col(value_col), "_complete": is_complete}
    )
    return samples.where("_complete").drop("_complete")


def training_samples(series: DataFrame, train_only_scaler: bool = False) -> DataFrame:
    """Build scaled samples for initial training. Windows may span gaps, since markets close on some days."""
    return lag_samples(with_scaled(with_split(series), train_only_scaler), "scaled")


def retraining_samples(
    series: DataFrame, min_days: int = MIN_RUN_DAYS, train_only_scaler: bool = False
) -> DataFrame:
    """Build scaled samples from runs of at least ``min_days``. Gaps here are outages, so windows never span them."""
    long_runs = keep_long_runs(series, min_days)
    return lag_samples(
        with_scaled(with_split(long_runs), train_only_scaler), "scaled", unbroken=True
    )


def extract_scalers(samples: DataFrame) -> DataFrame:
    """Return the distinct scaler parameters used to build the samples."""
    return samples.select("symbol", "low", "high").distinct()
