"""DuckDB SQL fragments shared by the reference queries. Timestamps are returned as timezone-naive UTC."""

from __future__ import annotations

PRIMARY_SYMBOL_LITERAL = "'ORVEXA:BTCUSDT'"
DECAY_WEIGHTS = "[1, 1, 2, 4, 8, 16, 32]"


def to_utc(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_iso_timestamp(text_expr: str) -> str:
    """Build SQL that parses an ISO 8601 string to a naive UTC timestamp, or null if it is invalid."""
    timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"""CASE WHEN {text_expr} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({text_expr}, '{timestamp_pattern}') THEN try_cast({text_expr} AS TIMESTAMP)
        WHEN regexp_full_match({text_expr}, '{timestamp_pattern}(Z|[+-]((0\\d|1[0-7]):[0-5]\\d|18:00))')
        THEN {to_utc(f"try_cast({text_expr} AS TIMESTAMPTZ)")} END"""


def json_object(text_expr: str) -> str:
    """Build SQL that parses a string as a single JSON object, returning null for any other input."""
    return f"CASE WHEN json_valid({text_expr}) THEN CASE WHEN json_type({text_expr}) = 'OBJECT' THEN {text_expr}::JSON END END"


def json_text(json_expr: str, path: str) -> str:
    """Build SQL that extracts a JSON field, or null if it is not a string."""
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN ({json_expr} ->> '$.{path}') END"


def json_number(json_expr: str, path: str) -> str:
    """Build SQL that extracts a JSON field, or null if it is not a finite number."""
    value_expr = finite_or_null(f"try_cast({json_expr} ->> '$.{path}' AS DOUBLE)")
    return f"CASE WHEN json_type({json_expr}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value_expr} END"


def explode_json_array(table: str, text_expr: str, array_path: str) -> str:
    """Build SQL that explodes a JSON array field into one row per ``element``, with its index in ``pos``."""
    return f"""(
        SELECT *, unnest(listed) AS element, unnest(range(len(listed)))::INTEGER AS pos
        FROM (SELECT *, json_extract({json_object(text_expr)}, '$.{array_path}[*]') AS listed FROM {table}))"""


def bar_end(timestamp_expr: str) -> str:
    """Build SQL for the end of the hourly bar containing a timestamp. Bars start at 4 minutes past the hour."""
    return (
        f"date_trunc('hour', {timestamp_expr} - INTERVAL 4 MINUTE) + INTERVAL 64 MINUTE"
    )


def decay_forecast_sql(prices_expr: str) -> str:
    """Build SQL for the ``decay`` model's forecast from a list of seven prices."""
    return f"list_dot_product({prices_expr}, {DECAY_WEIGHTS}) / 64"


def full_windows_sql(table: str, order_by: str) -> str:
    """Build SQL for complete seven-row trailing ``prices`` windows per symbol, including the current row."""
    return f"""(
        SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY {order_by} ROWS 6 PRECEDING) AS prices
        FROM {table} QUALIFY len(prices) = 7)"""


def sentiment_ratio_sql(sentiment_col: str) -> str:
    """Build a SQL aggregate expression for the sentiment ratio of a group of labels."""
    positive_count, negative_count = (
        f"count(*) FILTER ({sentiment_col} = '{label}')"
        for label in ("Positive", "Negative")
    )
    return f"CASE WHEN {negative_count} > {positive_count} THEN -{negative_count} ELSE {positive_count} END / count(*)"


def move_probability(change_expr: str) -> str:
    """Build SQL for the signed probability that a forecast change overrides a sentiment label."""
    return f"coalesce(1.25 * ({change_expr}) / CASE WHEN {change_expr} > 0 THEN 5983.2 ELSE 5643.4 END, 0)"


SENTIMENT_COUNT_COLUMNS = """count(*) FILTER (sentiment = 'Positive') AS positive,
    count(*) FILTER (sentiment = 'Negative') AS negative,
    count(*) FILTER (coalesce(sentiment, '') NOT IN ('Positive', 'Negative')) AS neutral"""

FORECAST_STORE = f"""(
    SELECT row_id, symbol, {to_utc("ts")} AS ts, {finite_or_null("price")} AS price,
        {to_utc("prediction_time")} AS prediction_time, {finite_or_null("predicted_price")} AS predicted_price,
        {finite_or_null("volume")} AS volume
    FROM forecast_store)"""

KEYED_RECORDS = (
    f"(SELECT * FROM {FORECAST_STORE} WHERE symbol IS NOT NULL AND ts IS NOT NULL)"
)

NEWS = f"""(
    SELECT * REPLACE ({to_utc("date_time")} AS date_time, {to_utc("retrieved_at")} AS retrieved_at) FROM news_store)"""

ARTICLES = f"""(
    SELECT DISTINCT * REPLACE ({to_utc("retrieved_at")} AS retrieved_at), {parse_iso_timestamp("date_time")} AS published_at
    FROM article_messages)"""
