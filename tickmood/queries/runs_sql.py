"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.runs`."""

from tickmood.queries.bars_sql import TRAILING_WINDOWS
from tickmood.queries.series_sql import CANDIDATE_ERRORS, candidate_forecast_sql

LOGGED_RUNS = r"""
SELECT line_id, symbol, (row_number() OVER (PARTITION BY symbol ORDER BY line_id))::INTEGER AS run_seq,
    [try_cast(day AS DATE) FOR day IN regexp_extract_all(line, 'Date: (\d{4}-\d\d-\d\d)', 1)
        IF try_cast(day AS DATE) >= '0001-01-01'][1] AS run_date,
    nullif(regexp_extract(line, 'Model: ([^,]+),', 1), '') AS model_path,
    nullif(regexp_extract(line, 'Scaler: ([^,]+),', 1), '') AS scaler_path,
    try_cast(regexp_extract(line, 'Train Samples: (\d+)', 1) AS BIGINT) AS train_samples,
    try_cast(regexp_extract(line, 'RMSE: (\d+(\.\d+)?)', 1) AS DOUBLE) AS rmse
FROM run_log WHERE regexp_matches(line, 'RMSE: \d')"""

_SERVABLE_RUNS = f"(SELECT * FROM ({LOGGED_RUNS}) WHERE model_path IS NOT NULL)"

BEST_RUNS = f"""
SELECT symbol, line_id, model_path, scaler_path, rmse, count(*) OVER (PARTITION BY symbol) AS n_runs
FROM {_SERVABLE_RUNS} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY rmse, line_id) = 1"""

PROMOTIONS = f"""
SELECT line_id, symbol, model_path, rmse, previous_rmse, lead(line_id) OVER log AS replaced_by,
    coalesce(lead(place) OVER log, n_runs + 1) - place - 1 AS n_challengers
FROM (
    SELECT *, row_number() OVER log AS place, count(*) OVER (PARTITION BY symbol) AS n_runs,
        min(rmse) OVER (log ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_rmse
    FROM {_SERVABLE_RUNS} WINDOW log AS (PARTITION BY symbol ORDER BY line_id))
WHERE previous_rmse IS NULL OR rmse < previous_rmse
WINDOW log AS (PARTITION BY symbol ORDER BY line_id)"""

RECORDED_RUNS = f"""
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY line_id NULLS LAST, model_path))::INTEGER AS run_seq,
    run_date, model_path, scaler_path, train_samples, rmse
FROM (
    SELECT * FROM ({LOGGED_RUNS})
    UNION ALL BY NAME
    SELECT symbol, DATE '2024-06-01' AS run_date, 'models/' || model || '.model' AS model_path,
        'models/' || model || '.scaler' AS scaler_path, train_samples, round(rmse, 2) AS rmse
    FROM ({CANDIDATE_ERRORS}))"""

SERVED_FORECASTS = f"""
SELECT msg_id, symbol, bar_time, model, {candidate_forecast_sql("prices")} AS predicted_price,
    bar_time + INTERVAL 7 DAY AS prediction_time
FROM ({TRAILING_WINDOWS})
JOIN (SELECT symbol, arg_min(model, (round(rmse, 2), model)) AS model FROM ({CANDIDATE_ERRORS}) GROUP BY symbol)
USING (symbol)"""
