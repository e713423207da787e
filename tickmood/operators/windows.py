"""Build sliding price windows as forecaster input, and convert predictions to forecast records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    lead,
    pmod,
    row_number,
    sort_array,
    struct,
    unix_date,
    unix_micros,
)

from tickmood.functions.columns import last_items
from tickmood.functions.numbers import element_terms, weighted_sum
from tickmood.functions.times import DAY, to_micros
from tickmood.operators.ordering import trailing_values, with_running_aggregates
from tickmood.operators.series import WINDOW_SIZE, day_order_window, last_price_series
from tickmood.ranges import DayRange

HORIZON = timedelta(days=7)
WARM_START_DAYS = 8
WARM_START_TIME = timedelta(hours=23)


def filter_full_windows(windows: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Keep rows whose ``prices`` array has the ``size`` values required for a forecast."""
    return windows.where(F.size("prices") == size)


def with_recent_prices(bars: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Add ``prices`` to bars from a topic: up to ``size`` trailing prices per symbol, including the current bar.

    A symbol can have any number of bars per hour, so they are spread across tasks to avoid skew.
    """
    return with_running_aggregates(
        bars, ["symbol"], ["bar_time", "msg_id"], prices=trailing_values("price", size)
    )


def build_series_windows(
    series: DataFrame, order: list[str], size: int = WINDOW_SIZE
) -> DataFrame:
    """Build full sliding windows over a bounded series with one row per symbol and day, or per symbol and bar."""
    window = Window.partitionBy("symbol").orderBy(*order)
    return filter_full_windows(
        series.withColumn("prices", trailing_values("price", size).within(window)), size
    )


def get_warm_start_days(start_day: date) -> DayRange:
    """Return the lookback date range used to warm-start a forecaster on ``start_day``."""
    return DayRange(start_day - WARM_START_DAYS * DAY, start_day - DAY)


def get_warm_start_prices(
    forecasts: DataFrame,
    start_day: date,
    exact: bool = False,
    as_of_time: timedelta = WARM_START_TIME,
) -> DataFrame:
    """Return each symbol's latest stored price at ``as_of_time`` (UTC) on each of the eight days before ``start_day``.

    With ``exact``, the timestamp must match that time exactly. Days without a price are skipped. ``pos``
    numbers the days oldest first, and ``in_first_window`` flags those in the first new bar's window.
    """
    time_of_day = pmod(unix_micros("ts"), to_micros(DAY))
    is_exact = time_of_day == to_micros(as_of_time)
    is_eligible = is_exact if exact else time_of_day <= to_micros(as_of_time)
    candidates = forecasts.where(
        get_warm_start_days(start_day).holds("ts") & is_eligible
    )
    return last_price_series(candidates, "row_id").withColumns(
        {
            "is_exact": is_exact,
            "pos": row_number().over(day_order_window()) - 1,
            "in_first_window": lead("day", WINDOW_SIZE - 1)
            .over(day_order_window())
            .isNull(),
        }
    )


def get_latest_prices(series: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return each symbol's ``last_day`` and up to ``size`` latest daily ``prices``, oldest first."""
    ordered_prices = sort_array(collect_list(struct("day", "price")))["price"]
    return series.groupBy("symbol").agg(
        F.max("day").alias("last_day"), last_items(ordered_prices, size).alias("prices")
    )


def with_bar_ids(bars: DataFrame) -> DataFrame:
    """Add a ``row_id`` to bars aggregated from trades, increasing per symbol by bar time, then trade date."""
    return bars.withColumn("row_id", unix_micros("last_time"))


def to_forecast_records(scored: DataFrame, target_time: Column) -> DataFrame:
    """Convert scored bars to forecast records, with the bar time as ``ts`` and the target as ``prediction_time``."""
    return (
        scored.withColumn("prediction_time", target_time)
        .withColumnRenamed("bar_time", "ts")
        .drop("prices")
    )


def forecast_recursively(
    series: DataFrame, weights: Sequence[float], steps: int = HORIZON.days
) -> DataFrame:
    """Forecast ``steps`` days ahead from each day by applying a one-step linear model recursively.

    ``path`` holds every step's prediction, and ``actual_price`` is the close on ``target_day``, if any.
    """
    numbered = series.withColumn("day_number", unix_date("day"))
    target_window = (
        Window.partitionBy("symbol").orderBy("day_number").rangeBetween(steps, steps)
    )
    with_actuals = numbered.withColumn(
        "actual_price", F.max("price").over(target_window)
    )
    forecasts = build_series_windows(with_actuals, ["day_number"], len(weights))
    price_exprs = element_terms("prices", len(weights))
    for step in range(steps):
        forecasts = forecasts.withColumn(
            f"step_{step}", weighted_sum(price_exprs[step:], weights)
        )
        price_exprs.append(f"step_{step}")
    return forecasts.select(
        "symbol",
        "day",
        array(*price_exprs[-steps:]).alias("path"),
        col(price_exprs[-1]).alias("predicted_price"),
        date_add("day", steps).alias("target_day"),
        "actual_price",
    )
