"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.feeds`."""

from tickmood.queries.sql_parts import (
    ARTICLES,
    FORECAST_STORE,
    parse_iso_timestamp,
    explode_json_array,
    json_number,
    json_object,
    json_text,
    to_utc,
)

FRAME_TRADES = f"""
SELECT frame_id, pos, symbol,
    CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN epoch_ms(millis) ELSE received_at END AS ts,
    received_at, price, volume
FROM (
    SELECT frame_id, pos, {to_utc("received_at")} AS received_at, {json_text("element", "s")} AS symbol,
        {json_number("element", "p")} AS price, {json_number("element", "v")} AS volume,
        CASE WHEN json_type(element, '$.t') LIKE '%BIGINT' THEN try_cast(element ->> '$.t' AS BIGINT) END AS millis
    FROM {explode_json_array("trade_frames", "payload", "data")})
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL"""

_TIMESTAMP_FIELD = '"@timestamp"'

CHECKED_BARS = f"""
WITH decoded AS (
    SELECT msg_id, bar, {json_text("bar", "symbol")} AS symbol, {json_number("bar", "price")} AS price,
        {json_number("bar", "volume")} AS volume, {json_text("bar", _TIMESTAMP_FIELD)} AS stamp
    FROM (SELECT DISTINCT msg_id, {json_object("payload")} AS bar FROM bar_messages)),
checked AS (
    SELECT *, CASE WHEN bar IS NULL THEN 'malformed'
        WHEN list_count([bar ->> '$.symbol', bar ->> '$.price', bar ->> '$.volume', bar ->> '$.{_TIMESTAMP_FIELD}']) < 4
        THEN 'missing_field'
        WHEN symbol IS NULL OR price IS NULL OR volume IS NULL OR bar_time IS NULL THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM (SELECT *, {parse_iso_timestamp("stamp")} AS bar_time FROM decoded))
SELECT msg_id, status, symbol, price, volume, bar_time FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT msg_id, status FROM checked WHERE status <> 'ok'"""

VALID_BARS = f"(SELECT * EXCLUDE (status) FROM ({CHECKED_BARS}) WHERE status = 'ok')"

CHECKED_ARCHIVE_LINES = f"""
SELECT line_id, CASE WHEN record IS NULL THEN 'malformed'
        WHEN symbol IS NULL OR ts IS NULL OR price IS NULL THEN 'incomplete' ELSE 'ok' END AS status,
    symbol, ts, price, prediction_time, predicted_price, volume
FROM (
    SELECT *, {parse_iso_timestamp("made")} AS ts, {parse_iso_timestamp("target")} AS prediction_time
    FROM (
        SELECT *, {json_text("record", "symbol")} AS symbol, {json_text("record", "timestamp")} AS made,
            {json_number("record", "price")} AS price, {json_text("record", "prediction_time")} AS target,
            {json_number("record", "predicted_price")} AS predicted_price,
            {json_number("record", "volume")} AS volume
        FROM (
            SELECT line_id, {json_object("line")} AS record
            FROM archive_lines WHERE regexp_matches(line, '[^ \\t\\r\\n]'))))"""

ARCHIVE_RECORDS = (
    f"(SELECT * EXCLUDE (status) FROM ({CHECKED_ARCHIVE_LINES}) WHERE status = 'ok')"
)

EXPORTED_FORECASTS = f"SELECT * EXCLUDE (row_id) FROM {FORECAST_STORE}"

PAGE_ARTICLES = f"""
SELECT page_id, pos, {json_text("element", "title")} AS title,
    {json_text("element", "description")} AS description, {json_text("element", "publishedAt")} AS date_time,
    {json_text("element", "source.name")} AS source, {to_utc("retrieved_at")} AS retrieved_at
FROM {explode_json_array("article_pages", "body", "articles")}
WHERE json_type(element) = 'OBJECT'"""

FETCHED_STORIES = f"""
SELECT source, title, published_at, arg_max_null(description, (retrieved_at, page_id, pos)) AS description,
    min(retrieved_at) AS first_retrieved, max(retrieved_at) AS last_retrieved,
    count(DISTINCT page_id) AS n_pages
FROM (SELECT *, {parse_iso_timestamp("date_time")} AS published_at FROM ({PAGE_ARTICLES}))
WHERE source IS NOT NULL AND title IS NOT NULL AND published_at IS NOT NULL
GROUP BY ALL"""

FEED_STATUS_COUNTS = f"""
SELECT feed, status, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM (
    SELECT 'trades' AS feed, CASE WHEN symbol IS NULL THEN 'no_symbol'
        WHEN isfinite(price) AND isfinite(volume) THEN 'ok' ELSE 'bad_number' END AS status FROM trades
    UNION ALL SELECT 'bars', status FROM bar_messages JOIN ({CHECKED_BARS}) USING (msg_id)
    UNION ALL SELECT 'archive', status FROM ({CHECKED_ARCHIVE_LINES})
    UNION ALL SELECT 'articles', CASE WHEN article.description IS NULL THEN 'no_description'
        WHEN published_at IS NULL THEN 'bad_time' ELSE 'ok' END
    FROM article_messages JOIN {ARTICLES} article USING (msg_id))
GROUP BY feed, status"""
