"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.streams`, after all input is processed."""

from tickmood.queries.bars_sql import (
    BACKFILLED_FORECASTS,
    BAR_COLUMNS,
    VALID_TRADES,
    bar_forecasts_sql,
)
from tickmood.queries.feeds_sql import FRAME_TRADES, PAGE_ARTICLES, VALID_BARS
from tickmood.queries.news_sql import (
    COMPACTED_NEWS,
    KEYWORD_PATTERN,
    adjusted_articles_sql,
    text_scores_sql,
)
from tickmood.queries.reports_sql import overview
from tickmood.queries.series_sql import candidate_forecast_sql
from tickmood.queries.sql_parts import (
    ARTICLES,
    NEWS,
    KEYED_RECORDS,
    bar_end,
    decay_forecast_sql,
    full_windows_sql,
    parse_iso_timestamp,
    to_utc,
)
from tickmood.queries.store_sql import WARM_START_PRICES

_FEED_BAR_COLUMNS = f"""symbol, received_at::DATE AS trade_date, {bar_end("received_at")} AS bar_time,
    arg_max(price, (received_at, frame_id, pos)) AS price, sum(volume) AS volume"""

FEED_BARS = f"SELECT {_FEED_BAR_COLUMNS} FROM ({FRAME_TRADES}) GROUP BY ALL"

_ON_TIME_FEED_BARS = f"""
SELECT {_FEED_BAR_COLUMNS} FROM ({FRAME_TRADES})
WHERE frame_id % 7 <> 0 AND hour(received_at) NOT IN (2, 3) GROUP BY ALL"""

REPAIRED_FORECASTS = f"""
SELECT symbol, trade_date, bar_time, price, volume, predicted_price, prediction_time, first_predicted,
    arg_max(price, (bar_time, trade_date)) OVER same_day AS actual_price, sum(volume) OVER same_day AS total_volume
FROM ({bar_forecasts_sql(FEED_BARS)})
LEFT JOIN (
    SELECT symbol, trade_date, bar_time, predicted_price AS first_predicted FROM ({bar_forecasts_sql(_ON_TIME_FEED_BARS)})
) USING (symbol, trade_date, bar_time)
WINDOW same_day AS (PARTITION BY symbol, bar_time::DATE)"""

ON_TIME_BARS = f"""
SELECT {BAR_COLUMNS} FROM {VALID_TRADES} WHERE received_at <= bar_time + INTERVAL 10 MINUTE GROUP BY ALL"""

ON_TIME_FORECASTS = bar_forecasts_sql(ON_TIME_BARS)

_WARM_STARTED_BARS = f"""(
    SELECT symbol, day, price FROM ({WARM_START_PRICES}) WHERE is_exact UNION ALL BY NAME FROM {VALID_BARS})"""

WARM_STARTED_FORECASTS = f"""
SELECT msg_id, symbol, bar_time, bar_time + INTERVAL 7 HOUR AS local_time, price,
    local_time + INTERVAL 7 DAY AS prediction_time, {decay_forecast_sql("prices")} AS predicted_price, volume
FROM {full_windows_sql(_WARM_STARTED_BARS, "day NULLS LAST, msg_id")} WHERE msg_id IS NOT NULL"""

FORECASTS_IN_BOTH_SINKS = f"""
SELECT unnest(['archive', 'table']) AS sink, msg_id, symbol, bar_time, price,
    {decay_forecast_sql("prices")} AS predicted_price
FROM {full_windows_sql(VALID_BARS, "msg_id")}"""

FORECASTS_ACROSS_PROMOTION = f"""
SELECT msg_id, symbol, bar_time, price, model, {candidate_forecast_sql("prices")} AS predicted_price
FROM (
    SELECT *, CASE WHEN msg_id >= (SELECT min(msg_id) FROM bar_messages WHERE {to_utc("sent_at")} >= '2024-06-01')
        THEN 'trend' ELSE 'decay' END AS model
    FROM {full_windows_sql(VALID_BARS, "msg_id")})"""

SCORED_NEWS = f"""
SELECT msg_id, title, source, published_at, raw_sentiment, move_probability, sentiment
FROM {adjusted_articles_sql(KEYED_RECORDS)}"""

DEDUPLICATED_ARTICLES = f"""
SELECT msg_id, title, description, date_time, source, retrieved_at FROM {ARTICLES}
QUALIFY row_number() OVER (PARTITION BY title, description, date_time, source ORDER BY msg_id) = 1"""

OVERVIEW_OF_ALL_DAYS = overview(NEWS, KEYED_RECORDS, "IS NOT NULL")

SUBSCRIBED_FORECASTS = f"""
SELECT symbol, trade_date, bar_time, price, volume,
    CASE WHEN model IS NULL THEN 'unserved' WHEN len(prices) < 7 THEN 'warming' ELSE 'forecast' END AS status,
    CASE WHEN status = 'forecast' THEN list_dot_product(list_resize(prices, 7, 0), model) END AS predicted_price,
    CASE WHEN status = 'forecast' THEN bar_time + horizon END AS prediction_time
FROM (
    SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY bar_time, trade_date ROWS 6 PRECEDING) AS prices
    FROM ({FEED_BARS}))
JOIN (VALUES
    ('ORVEXA:BTCUSDT', [1 / 64, 1 / 64, 2 / 64, 4 / 64, 8 / 64, 16 / 64, 32 / 64], INTERVAL 7 DAY),
    ('TALMIRO:VQJSKUSDT', [0, 0, 0, 0, 0, -1, 2], INTERVAL 1 HOUR),
    ('BRUNEXO:FCRLTUSD', NULL, NULL)) subscriptions (symbol, model, horizon) USING (symbol)"""

COLLECTED_NEWS = f"""
WITH collected AS (
    SELECT *, page_id || ':' || pos AS msg_id, {parse_iso_timestamp("date_time")} AS published_at FROM ({PAGE_ARTICLES}))
SELECT page_id, pos, 1 + (retrieved_at >= '2024-05-08')::INTEGER + (retrieved_at >= '2024-05-15')::INTEGER AS run,
    title, source, published_at, retrieved_at, raw_sentiment, move_probability, sentiment,
    published_at::DATE BETWEEN '2024-05-07' AND '2024-05-19'
        AND regexp_matches(concat(title, ' ', description), {KEYWORD_PATTERN}) AS found
FROM {adjusted_articles_sql(KEYED_RECORDS, "collected")}"""

CORRECTED_OVERVIEW = f"""
WITH compacted AS ({COMPACTED_NEWS}),
descriptions AS (SELECT news_id AS id, description AS text FROM compacted WHERE description IS NOT NULL),
relabelled AS (
    SELECT date_time, coalesce(raw_sentiment, sentiment) AS sentiment
    FROM compacted LEFT JOIN ({text_scores_sql("descriptions", "news_id")}) USING (news_id)),
backfilled AS (SELECT *, bar_time AS ts, epoch_us(trade_date) AS row_id FROM ({BACKFILLED_FORECASTS})),
records AS (
    FROM {KEYED_RECORDS} WHERE ts::DATE NOT IN (SELECT ts::DATE FROM backfilled) UNION ALL BY NAME FROM backfilled)
SELECT * FROM ({overview("relabelled", "records", "IS NOT NULL")})"""
