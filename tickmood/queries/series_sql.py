"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.series`."""

from tickmood.queries.feeds_sql import ARCHIVE_RECORDS
from tickmood.queries.sql_parts import decay_forecast_sql, full_windows_sql

VALID_HISTORY = r"""(
    SELECT *, try_cast(left(date_text, 10) AS DATE) AS day FROM price_history
    WHERE regexp_matches(date_text, '^\d{4}-\d\d-\d\d') AND date_text NOT LIKE '0000%'
        AND day IS NOT NULL AND isfinite(close_price))"""

HISTORY_SERIES = f"(SELECT symbol, day, arg_max(close_price, line_id) AS price FROM {VALID_HISTORY} GROUP BY ALL)"

# Gaps and islands: the date minus its row number is constant within a run of consecutive days.
_ARCHIVE_SERIES = f"""(
    SELECT * EXCLUDE (anchor), (dense_rank() OVER (PARTITION BY symbol ORDER BY anchor) - 1)::INTEGER AS run_id
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY symbol ORDER BY day))::INTEGER AS anchor
        FROM (
            SELECT symbol, ts::DATE AS day, max(ts) AS ts, arg_max(price, (ts, line_id)) AS price
            FROM {ARCHIVE_RECORDS} GROUP BY ALL)))"""

DAY_RUNS = f"""
SELECT symbol, run_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
    (min(day) - lag(max(day)) OVER (PARTITION BY symbol ORDER BY run_id))::INTEGER AS gap_days,
    count(*) >= 90 AS long_enough
FROM {_ARCHIVE_SERIES} GROUP BY symbol, run_id"""

CONTINUOUS_DAYS = f"SELECT * FROM {_ARCHIVE_SERIES} QUALIFY count(*) OVER (PARTITION BY symbol, run_id) >= 90"


def _split_and_scale_sql(series: str) -> str:
    return f"""(
        SELECT *, CASE WHEN rank_fraction <= 0.75 THEN 'train' ELSE 'test' END AS split,
            coalesce(nullif(high - low, 0), 1) AS span, (price - low) / span AS scaled,
            count(*) FILTER (rank_fraction <= 0.75) OVER (PARTITION BY symbol) AS train_samples
        FROM (
            SELECT *, percent_rank() OVER (PARTITION BY symbol ORDER BY day) AS rank_fraction,
                min(price) OVER (PARTITION BY symbol) AS low, max(price) OVER (PARTITION BY symbol) AS high
            FROM {series}))"""


def _samples_sql(series: str, value_col: str, partition_cols: str) -> str:
    return f"""(
        SELECT *, {value_col} AS y,
            list({value_col}) OVER (PARTITION BY {partition_cols} ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS x
        FROM {_split_and_scale_sql(series)} QUALIFY len(x) = 7)"""


SPLIT_CLOSES = f"""
SELECT symbol, day, price AS close_price, rank_fraction, split,
    (row_number() OVER (PARTITION BY symbol, split ORDER BY day) - 1)::INTEGER AS pos
FROM {_split_and_scale_sql(HISTORY_SERIES)}"""

SCALED_CLOSES = f"""
WITH days AS {_split_and_scale_sql(HISTORY_SERIES)}
SELECT symbol, day, price AS close_price, low, high, scaled, scaled * span + low AS restored,
    (price - train_low) / coalesce(nullif(train_high - train_low, 0), 1) AS train_scaled
FROM days JOIN (
    SELECT symbol, min(price) AS train_low, max(price) AS train_high FROM days WHERE split = 'train' GROUP BY ALL)
USING (symbol)"""

TRAINING_SAMPLES = f"SELECT symbol, day, split, x, y FROM {_samples_sql(HISTORY_SERIES, 'scaled', 'symbol, split')}"

RETRAINING_SAMPLES = f"""
SELECT symbol, day, split, x, y, price
FROM {_samples_sql(f"({CONTINUOUS_DAYS})", "scaled", "symbol, split, run_id")}"""


def candidate_forecast_sql(prices_expr: str) -> str:
    """Build SQL that forecasts from a list of seven prices using the candidate named in the ``model`` column."""
    return f"""CASE model WHEN 'decay' THEN {decay_forecast_sql(prices_expr)} WHEN 'last' THEN {prices_expr}[7]
        ELSE 2 * {prices_expr}[7] - {prices_expr}[6] END"""


CANDIDATE_ERRORS = f"""
SELECT symbol, model, count(*) AS n_windows, train_samples,
    sqrt(avg(({candidate_forecast_sql("x")} - y) ** 2)) AS rmse, avg(abs({candidate_forecast_sql("x")} - y)) AS mae
FROM (
    SELECT *, unnest(['decay', 'last', 'trend']) AS model
    FROM {_samples_sql(HISTORY_SERIES, "price", "symbol, split")} WHERE split = 'test')
GROUP BY symbol, model, train_samples"""

WEEK_FORECASTS = f"""
WITH RECURSIVE series AS {HISTORY_SERIES},
extended AS (
    SELECT symbol, day, prices FROM {full_windows_sql("series", "day")}
    UNION ALL
    SELECT symbol, day, list_append(prices, {decay_forecast_sql("prices[-7:]")}) FROM extended WHERE len(prices) < 14)
SELECT made.symbol, made.day, prices[8:] AS path, prices[14] AS predicted_price, made.day + 7 AS target_day,
    series.price AS actual_price
FROM extended made LEFT JOIN series ON series.symbol = made.symbol AND series.day = made.day + 7
WHERE len(prices) = 14"""
