"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.store`."""

from tickmood.queries.feeds_sql import ARCHIVE_RECORDS
from tickmood.queries.sql_parts import (
    PRIMARY_SYMBOL_LITERAL,
    KEYED_RECORDS,
    FORECAST_STORE,
    move_probability,
    to_utc,
)

WATCHED_RECORDS = f"""
SELECT row_id, {to_utc("ts")}::DATE AS day, symbol, {to_utc("ts")} AS ts, price,
    {to_utc("prediction_time")} AS prediction_time, predicted_price, volume
FROM forecast_store
WHERE symbol IN ({PRIMARY_SYMBOL_LITERAL}, 'TALMIRO:VQJSKUSDT', 'ORVEXA:UNLISTED') AND day BETWEEN '2024-05-07' AND '2024-05-18'"""

_VALUES = "struct_pack(price, prediction_time, predicted_price, volume)"

RESTORED_RECORDS = f"""
SELECT symbol, ts, unnest(coalesce(kept, archived)),
    CASE WHEN kept IS NULL THEN 'archive' WHEN archived IS NULL THEN 'store' ELSE 'both' END AS origin,
    kept IS NOT NULL AND archived IS NOT NULL AND kept IS DISTINCT FROM archived AS differs
FROM (SELECT symbol, ts, arg_max({_VALUES}, row_id) AS kept FROM {KEYED_RECORDS} GROUP BY ALL)
FULL JOIN (SELECT symbol, ts, arg_max({_VALUES}, line_id) AS archived FROM {ARCHIVE_RECORDS} GROUP BY ALL)
USING (symbol, ts)"""

WARM_START_PRICES = f"""
SELECT *, ts::TIME = '23:00:00' AS is_exact,
    (row_number() OVER (PARTITION BY symbol ORDER BY day) - 1)::INTEGER AS pos,
    row_number() OVER (PARTITION BY symbol ORDER BY day DESC) <= 6 AS in_first_window
FROM (
    SELECT symbol, ts::DATE AS day, max(ts) AS ts, arg_max(price, (ts, row_id)) AS price
    FROM {KEYED_RECORDS}
    WHERE price IS NOT NULL AND ts::TIME <= '23:00:00' AND day BETWEEN '2024-05-12' AND '2024-05-19'
    GROUP BY ALL)"""

STORED_CLOSES = f"""(
    SELECT symbol, ts::DATE AS day, arg_max(price, (ts, row_id)) AS close
    FROM {KEYED_RECORDS} WHERE price IS NOT NULL GROUP BY ALL)"""

MONTHLY_ACCURACY = f"""
SELECT symbol, date_trunc('month', day)::DATE AS month, count(*) AS n_forecasts, count(close) AS n_matched,
    sqrt(avg((predicted_price - close) ** 2)) AS rmse, avg(abs(predicted_price - close)) AS mae
FROM (SELECT symbol, prediction_time::DATE AS day, predicted_price FROM {FORECAST_STORE})
LEFT JOIN {STORED_CLOSES} USING (symbol, day)
WHERE symbol IS NOT NULL AND day IS NOT NULL AND predicted_price IS NOT NULL
GROUP BY ALL"""

LOCAL_DAILY_PRICES = f"""
SELECT symbol, local::DATE AS local_day, year(local)::INTEGER AS year, month(local)::INTEGER AS month,
    day(local)::INTEGER AS day_of_month, max(local) AS local_time, arg_max_null(price, (ts, row_id)) AS price,
    coalesce(sum(volume), 0) AS total_volume
FROM (SELECT *, ts + INTERVAL 7 HOUR AS local FROM {KEYED_RECORDS}) GROUP BY ALL"""


def first_forecasts_sql(records: str) -> str:
    """Return SQL for the first ``forecast`` per symbol and day, with its timestamp as ``made``."""
    return f"""(
        SELECT symbol, ts::DATE AS day, arg_min(predicted_price, (ts, row_id)) AS forecast, min(ts) AS made
        FROM {records} WHERE predicted_price IS NOT NULL GROUP BY ALL)"""


FORECAST_MOVES = f"""
WITH firsts AS {first_forecasts_sql(KEYED_RECORDS)}
SELECT today.symbol, today.day, today.forecast AS first_forecast, tomorrow.forecast AS next_forecast,
    next_forecast - first_forecast AS change, {move_probability("change")} AS move_probability
FROM firsts today LEFT JOIN firsts tomorrow ON tomorrow.symbol = today.symbol AND tomorrow.day = today.day + 1"""

MOVE_BOUNDS = f"""
SELECT symbol, count(*) AS n_moves,
    max(change) FILTER (change > 0) AS highest, arg_min(day, (-change, day)) FILTER (change > 0) AS highest_day,
    min(change) FILTER (change < 0) AS lowest, arg_min(day, (change, day)) FILTER (change < 0) AS lowest_day,
    count(*) FILTER (change > 5983.2 OR change < -5643.4) AS n_beyond
FROM ({FORECAST_MOVES}) WHERE change IS NOT NULL GROUP BY ALL"""

LAST_WRITTEN_RECORDS = f"""
SELECT row_id, {to_utc("ts")}::DATE AS day, symbol, {to_utc("ts")} AS ts, price, {to_utc("prediction_time")} AS prediction_time,
    predicted_price, volume
FROM forecast_store
QUALIFY symbol IS NULL OR ts IS NULL OR row_id = max(row_id) OVER (PARTITION BY symbol, ts)"""
