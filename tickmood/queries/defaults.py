"""Default symbols, periods and dates for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tickmood.models.bundle import Bundle
from tickmood.models.linear import CANDIDATES
from tickmood.models.registry import Registry
from tickmood.ranges import DayRange, MinuteRange

PRIMARY_SYMBOL = "ORVEXA:BTCUSDT"
WATCHED_SYMBOLS = (PRIMARY_SYMBOL, "TALMIRO:VQJSKUSDT", "ORVEXA:UNLISTED")
# Model name per subscribed symbol, and forecast horizon per model (only for models that exist).
SUBSCRIPTIONS = {
    PRIMARY_SYMBOL: "decay",
    "TALMIRO:VQJSKUSDT": "trend",
    "BRUNEXO:FCRLTUSD": "missing",
}
HORIZONS = {"decay": timedelta(days=7), "trend": timedelta(hours=1)}
KEYWORD = "Bitcoin"
LOCAL_ZONE = "+07:00"
DEPLOYED_MODEL = "decay"
POSITION_WEIGHTS = (1, 2, 3)
CANDIDATE_GRACE_PERIODS = [
    timedelta(minutes=minutes) for minutes in (0, 1, 10, 60, 1440)
]

REPORT_DAYS = DayRange.parse("2024-05-07", "2024-05-19")
WATCHED_DAYS = DayRange.parse("2024-05-07", "2024-05-18")
OVERVIEW_DAYS = DayRange.parse("2024-01-01", "2024-05-26")
INTRADAY_MINUTES = MinuteRange.parse("2024-05-13T09:30", "2024-05-17T16:04")

SERVING_START = date(2024, 5, 20)
FIRST_RETRAINING = date(2023, 11, 1)
LAST_RETRAINING = date(2024, 3, 1)
PROMOTION_DAY = date(2024, 6, 1)
WEEKLY_FETCHES = ("2024-05-08", "2024-05-15")
OUTAGE_HOURS = [2, 3]


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def split_into_loads(
    df: DataFrame, time_col: str, *cutoffs: str
) -> dict[str, DataFrame]:
    """Split rows into named loads, starting a new one at each UTC cutoff. Null timestamps go in the last load."""
    loads, remaining = {}, df
    for load_number, cutoff in enumerate(cutoffs, 1):
        is_before = col(time_col) < parse_utc_timestamp(cutoff)
        loads[f"load-{load_number}"], remaining = remaining.where(
            is_before
        ), remaining.where(~is_before | isnull(time_col))
    return {**loads, f"load-{len(cutoffs) + 1}": remaining}


def deploy(
    spark: SparkSession, path: str, model_name: str = DEPLOYED_MODEL
) -> Registry:
    """Register a built-in forecasting model and deploy it for all symbols."""
    registry = Registry(spark, path)
    registry.deploy(model_name, Bundle(CANDIDATES[model_name]))
    return registry
