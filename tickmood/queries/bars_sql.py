"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.bars`."""

from tickmood.queries.feeds_sql import VALID_BARS
from tickmood.queries.sql_parts import (
    bar_end,
    decay_forecast_sql,
    full_windows_sql,
    to_utc,
)

VALID_TRADES = f"""(
    SELECT *, time::DATE AS trade_date, {bar_end("time")} AS bar_time
    FROM (
        SELECT seq, symbol, price, volume, {to_utc("received_at")} AS received_at,
            {to_utc("coalesce(ts, trades.received_at)")} AS time
        FROM trades WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(volume)))"""

BAR_COLUMNS = """symbol, trade_date, bar_time, arg_max(price, (time, seq)) AS price, sum(volume) AS volume,
    count(*) AS n_trades"""

HOURLY_BARS = f"SELECT {BAR_COLUMNS}, arg_max(seq, (time, seq)) AS last_seq FROM {VALID_TRADES} GROUP BY ALL"

DAILY_CLOSES = f"""
SELECT symbol, trade_date AS day, max(time) AS last_time, arg_max(price, (time, seq)) AS close_price,
    sum(volume) AS total_volume, count(*) AS n_trades
FROM {VALID_TRADES} GROUP BY ALL"""

MERGED_BARS = f"""
SELECT {BAR_COLUMNS},
    count(DISTINCT (received_at < '2024-05-10 12:30:00', received_at < '2024-05-15 12:30:00'))::INTEGER AS n_loads
FROM {VALID_TRADES} GROUP BY ALL"""

LATE_TRADES = f"""
SELECT symbol, grace_minutes, count(*) AS n_trades, count(*) FILTER (is_late) AS n_late,
    coalesce(sum(volume) FILTER (is_late), 0) AS late_volume
FROM (
    SELECT *, received_at > bar_time + to_minutes(grace_minutes) AS is_late
    FROM (SELECT *, unnest([0, 1, 10, 60, 1440]) AS grace_minutes FROM {VALID_TRADES}))
GROUP BY ALL"""

FEED_GAPS = f"""
SELECT *, date_diff('hour', last_hour, next_hour) - 1 AS missing_hours
FROM (
    SELECT *, lead(last_hour) OVER (PARTITION BY symbol ORDER BY last_hour) AS next_hour
    FROM (SELECT DISTINCT symbol, date_trunc('hour', bar_time) AS last_hour FROM {VALID_BARS}))
WHERE missing_hours > 0"""

TRAILING_WINDOWS = f"SELECT msg_id, symbol, bar_time, prices FROM {full_windows_sql(VALID_BARS, 'bar_time, msg_id')}"


def bar_forecasts_sql(bars_query: str) -> str:
    """Build the SQL that computes ``decay`` forecasts from the bars returned by ``bars_query``."""
    return f"""
        SELECT symbol, trade_date, bar_time, price, bar_time + INTERVAL 7 DAY AS prediction_time,
            {decay_forecast_sql("prices")} AS predicted_price, volume
        FROM {full_windows_sql(f"({bars_query})", "bar_time, trade_date")}"""


BACKFILLED_FORECASTS = bar_forecasts_sql(HOURLY_BARS)
