"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.reports`."""

from tickmood.queries.bars_sql import BACKFILLED_FORECASTS
from tickmood.queries.news_sql import daily_sentiment_sql, adjusted_articles_sql
from tickmood.queries.sql_parts import (
    PRIMARY_SYMBOL_LITERAL,
    NEWS,
    KEYED_RECORDS,
    FORECAST_STORE,
)
from tickmood.queries.store_sql import STORED_CLOSES

_REPORT_DAYS_FILTER = "BETWEEN '2024-05-07' AND '2024-05-19'"
_OVERVIEW_DAYS_FILTER = "BETWEEN '2024-01-01' AND '2024-05-26'"
_INTRADAY_FILTER = "BETWEEN '2024-05-13 09:30:00' AND '2024-05-17 16:04:59.999999'"


def overview(news: str, forecasts: str, date_filter: str) -> str:
    """Build SQL for the market overview on dates matching ``date_filter``."""
    return f"""
        WITH actual AS (
            SELECT symbol, ts::DATE AS day, arg_max_null(price, (ts, row_id)) AS actual_price,
                coalesce(sum(volume), 0) AS total_volume
            FROM {forecasts} WHERE day {date_filter} GROUP BY ALL),
        predicted AS (
            SELECT symbol, prediction_time::DATE AS day, arg_min_null(predicted_price, ts) AS predicted_price
            FROM (
                SELECT * FROM {forecasts} WHERE prediction_time::DATE {date_filter}
                QUALIFY 1 = row_number() OVER (
                    PARTITION BY symbol, ts::DATE ORDER BY prediction_time DESC, row_id DESC))
            GROUP BY ALL),
        tones AS (SELECT * FROM ({daily_sentiment_sql(news)}) WHERE day {date_filter}),
        priced AS (SELECT * FROM actual FULL JOIN predicted USING (symbol, day)),
        axis AS (SELECT symbol, day FROM priced UNION SELECT symbol, tones.day FROM priced, tones)
        SELECT symbol, day, actual_price, predicted_price, total_volume, coalesce(positive, 0) AS positive,
            coalesce(negative, 0) AS negative, coalesce(neutral, 0) AS neutral,
            coalesce(sentiment_ratio, 0) AS sentiment_ratio
        FROM axis LEFT JOIN priced USING (symbol, day) LEFT JOIN tones USING (day)"""


MARKET_OVERVIEW = overview(NEWS, KEYED_RECORDS, _OVERVIEW_DAYS_FILTER)

REBUILT_OVERVIEW = f"""
WITH records AS (SELECT *, bar_time AS ts, trade_date AS row_id FROM ({BACKFILLED_FORECASTS})),
scored AS (SELECT published_at AS date_time, sentiment FROM {adjusted_articles_sql("records")})
SELECT * FROM ({overview("scored", "records", _OVERVIEW_DAYS_FILTER)})"""


def _news_sections_sql(
    condition: str, order_col: str, limit: int, timestamp_expr: str
) -> str:
    return f"""
        SELECT 'total' AS section, 'news' AS item, count(*) AS n FROM {NEWS} WHERE {condition}
        UNION ALL BY NAME
        SELECT 'sentiment' AS section, sentiment AS item, count(*) AS n
        FROM {NEWS} WHERE {condition} AND sentiment IS NOT NULL GROUP BY sentiment
        UNION ALL BY NAME
        SELECT 'news' AS section, news_id AS item, coalesce(title, 'No title') AS title,
            coalesce(description, 'No description') AS description, coalesce(source, 'No source') AS source,
            coalesce(sentiment, 'No sentiment') AS sentiment, {timestamp_expr}
        FROM (SELECT * FROM {NEWS} WHERE {condition} ORDER BY {order_col} DESC, news_id LIMIT {limit})"""


_FORMATTED_DATE_COLUMN = (
    "coalesce(strftime(date_time, '%Y-%m-%dT%H:%M:%SZ'), 'No date') AS date_time"
)

INTRADAY_REPORT = f"""
{_news_sections_sql(f"retrieved_at {_INTRADAY_FILTER}", "retrieved_at", 6154, _FORMATTED_DATE_COLUMN)}
UNION ALL BY NAME
SELECT 'price' AS section, row_id::VARCHAR AS item, symbol, ts, price, predicted_price AS prediction,
    prediction_time AS timestamp_prediction, volume,
    coalesce(sum(volume) OVER (PARTITION BY symbol), 0) AS total_volume
FROM {KEYED_RECORDS} WHERE ts {_INTRADAY_FILTER}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, row_id DESC) <= 10"""

DAILY_SNAPSHOTS = f"""
SELECT symbol, ts::DATE AS day, ts, price, predicted_price, prediction_time,
    coalesce(sum(volume) OVER same_day, 0) AS total_volume, count(*) OVER same_day AS n_rows
FROM {KEYED_RECORDS}
WINDOW same_day AS (PARTITION BY symbol, ts::DATE)
QUALIFY row_number() OVER (same_day ORDER BY ts DESC, row_id DESC) = 1"""


def _daily_report_sql(price_sections: str) -> str:
    return f"""
        SELECT section, item, day, n, title, description, source, sentiment, ts, price, total_volume,
            predicted_price, prediction_time
        FROM (
            {_news_sections_sql(f"date_time::DATE {_REPORT_DAYS_FILTER}", "date_time", 1000, "date_time AS ts")}
            UNION ALL BY NAME {price_sections})"""


DAILY_REPORT = _daily_report_sql(
    f"""
    SELECT 'real' AS section, symbol AS item, day, ts, price, total_volume
    FROM ({DAILY_SNAPSHOTS}) WHERE day {_REPORT_DAYS_FILTER}
    UNION ALL BY NAME
    SELECT 'prediction' AS section, symbol AS item, ts::DATE AS day, max(prediction_time) AS prediction_time,
        arg_max_null(predicted_price, (prediction_time, row_id)) AS predicted_price
    FROM {KEYED_RECORDS} WHERE prediction_time::DATE {_REPORT_DAYS_FILTER} GROUP BY symbol, day"""
)

NESTED_REPORT = f"""
SELECT {PRIMARY_SYMBOL_LITERAL} AS symbol, max(n) FILTER (section = 'total') AS total_news,
    coalesce(list({{key: item, doc_count: n}} ORDER BY n DESC, item) FILTER (section = 'sentiment'), []) AS sentiments,
    coalesce(
        list(
            {{id: item, date_time: ts, description: description, sentiment: sentiment, source: source, title: title}}
            ORDER BY ts DESC, item) FILTER (section = 'news'),
        []) AS news,
    coalesce(
        list({{'timestamp': ts, price: price, total_volume: total_volume}} ORDER BY day)
            FILTER (section = 'real' AND item = {PRIMARY_SYMBOL_LITERAL}),
        []) AS latest_financial_real,
    coalesce(
        list({{predicted_price: predicted_price, prediction_time: prediction_time}} ORDER BY day)
            FILTER (section = 'prediction' AND item = {PRIMARY_SYMBOL_LITERAL}),
        []) AS latest_financial_prediction
FROM ({DAILY_REPORT})"""

SNAPSHOT_REPORT = _daily_report_sql(
    f"SELECT 'snapshot' AS section, symbol AS item, * FROM ({DAILY_SNAPSHOTS}) WHERE day {_REPORT_DAYS_FILTER}"
)

HEADLINE_CARDS = f"""
SELECT symbol, (SELECT count(*) FROM {NEWS} WHERE date_time::DATE {_REPORT_DAYS_FILTER}) AS total_news,
    coalesce(sum(volume) FILTER (ts::DATE {_REPORT_DAYS_FILTER}), 0) AS total_volume,
    rtrim(rtrim(printf('%.4f', total_volume), '0'), '.') || ' BTC' AS volume_label,
    arg_max_null(price, (ts, row_id)) FILTER (ts::DATE {_REPORT_DAYS_FILTER}) AS last_price
FROM {FORECAST_STORE} WHERE symbol IS NOT NULL GROUP BY symbol"""

SENTIMENT_RETURN_CORRELATION = f"""
WITH closes AS {STORED_CLOSES},
returns AS (
    SELECT today.symbol, today.day, today.close / before.close - 1 AS day_return, unnest([0, 1]) AS lag_days
    FROM closes today JOIN closes before ON before.symbol = today.symbol AND before.day = today.day - 1
    WHERE before.close <> 0)
SELECT symbol, lag_days, count(*) AS n_days,
    CASE WHEN n_days >= 3 AND count(DISTINCT day_return) > 1 AND count(DISTINCT sentiment_ratio) > 1
        THEN corr(sentiment_ratio, day_return) END AS correlation
FROM returns JOIN ({daily_sentiment_sql(NEWS)}) tones ON tones.day = returns.day - lag_days
GROUP BY symbol, lag_days"""
