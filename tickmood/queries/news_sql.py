"""DuckDB reference SQL for the queries in :mod:`tickmood.queries.news`."""

from tickmood.queries.sql_parts import (
    ARTICLES,
    PRIMARY_SYMBOL_LITERAL,
    NEWS,
    KEYED_RECORDS,
    SENTIMENT_COUNT_COLUMNS,
    move_probability,
    sentiment_ratio_sql,
)
from tickmood.queries.store_sql import first_forecasts_sql
from tickmood.queries.text_sql import (
    DESCRIPTIONS,
    HOLDOUT_SPLIT,
    LABELLED_TEXTS,
    seeded_random_sql,
    lemmatize_sql,
    lower,
)

KEYWORD_PATTERN = "'[Bb][Ii][Tt][Cc][Oo][Ii][Nn]'"

_MATCHES = f"""(
    SELECT *, coalesce(regexp_matches(title, {KEYWORD_PATTERN}), false) AS in_title,
        coalesce(regexp_matches(description, {KEYWORD_PATTERN}), false) AS in_description
    FROM {ARTICLES}
    WHERE (in_title OR in_description) AND lang IN ('en', 'En', 'eN', 'EN')
        AND published_at::DATE BETWEEN '2024-05-07' AND '2024-05-19')"""

MATCHED_ARTICLES = f"SELECT msg_id, title, source, published_at, in_title, in_description FROM {_MATCHES}"

POPULAR_ARTICLES = f"""
SELECT msg_id, (row_number() OVER (ORDER BY popularity DESC NULLS LAST, msg_id))::INTEGER AS place,
    title, source, published_at, popularity
FROM {_MATCHES} QUALIFY place <= 100"""

SOURCE_SENTIMENT = f"""
SELECT coalesce(source, 'No source') AS source, count(*) AS total, {SENTIMENT_COUNT_COLUMNS},
    {sentiment_ratio_sql("sentiment")} AS sentiment_ratio, count(DISTINCT date_time::DATE) AS news_days,
    max(date_time) AS last_published
FROM {NEWS} GROUP BY 1"""


def daily_sentiment_sql(news: str) -> str:
    """Build SQL for sentiment counts and the sentiment ratio per publication date."""
    return f"""
        SELECT date_time::DATE AS day, count(*) AS total, {SENTIMENT_COUNT_COLUMNS}, {sentiment_ratio_sql("sentiment")} AS sentiment_ratio
        FROM {news} WHERE date_time IS NOT NULL GROUP BY 1"""


DAILY_SENTIMENT = daily_sentiment_sql(NEWS)

COMPACTED_NEWS = f"""
SELECT *, count(*) OVER article AS copies, count(DISTINCT sentiment) OVER article AS n_labels
FROM {NEWS}
WINDOW article AS (PARTITION BY title, description, date_time, source)
QUALIFY row_number() OVER (article ORDER BY retrieved_at DESC NULLS LAST, news_id) = 1"""


def _join_forecast_moves_sql(articles: str, published_col: str, forecasts: str) -> str:
    primary_forecasts = f"(SELECT * FROM {first_forecasts_sql(forecasts)} WHERE symbol = {PRIMARY_SYMBOL_LITERAL})"
    return f"""(
        SELECT article.*, {published_col}::DATE AS day, today.forecast AS first_forecast,
            tomorrow.forecast AS next_forecast, tomorrow.made AS known_at,
            next_forecast - first_forecast AS change, {move_probability("change")} AS move_probability
        FROM {articles} article
        LEFT JOIN {primary_forecasts} today ON today.day = {published_col}::DATE
        LEFT JOIN {primary_forecasts} tomorrow ON tomorrow.day = {published_col}::DATE + 1)"""


ARTICLE_MOVES = f"""
SELECT news_id, day, first_forecast, next_forecast, change, move_probability
FROM {_join_forecast_moves_sql(NEWS, "date_time", KEYED_RECORDS)}"""


def _word_scores_sql(documents: str) -> str:
    return f"""(
        SELECT *, CASE greatest(score_negative, score_neutral, score_positive)
            WHEN score_negative THEN 0 WHEN score_neutral THEN 1 ELSE 2 END AS predicted
        FROM (
            SELECT id, coalesce(sum(w_negative), 0)::BIGINT AS score_negative,
                coalesce(sum(w_neutral), 0)::BIGINT AS score_neutral,
                coalesce(sum(w_positive), 0)::BIGINT AS score_positive
            FROM {documents} LEFT JOIN {lemmatize_sql(documents)} USING (id) LEFT JOIN lexicon ON word = {lower("token")}
            GROUP BY id))"""


def text_scores_sql(documents: str, id_alias: str) -> str:
    """Build SQL to score and label ``(id, text)`` rows with the deployed model, aliasing ``id`` as ``id_alias``."""
    return f"""
        SELECT id AS {id_alias}, score_negative, score_neutral, score_positive,
            ['Negative', 'Neutral', 'Positive'][predicted + 1] AS raw_sentiment
        FROM {_word_scores_sql(documents)}"""


ARTICLE_SCORES = text_scores_sql(DESCRIPTIONS, "msg_id")

DEPLOYED_MODEL_QUALITY = f"""
WITH scored AS (SELECT label, predicted FROM ({HOLDOUT_SPLIT}) JOIN {_word_scores_sql(LABELLED_TEXTS)} ON id = line_id),
classes AS (
    SELECT class AS label, count(*) FILTER (given = 0) AS as_negative, count(*) FILTER (given = 1) AS as_neutral,
        count(*) FILTER (given = 2) AS as_positive, count(given) AS n_true,
        count(*) - count(given) AS n_predicted, 2 * count(*) FILTER (given = class) / count(*) AS f1
    FROM (SELECT label AS class, predicted AS given FROM scored UNION ALL SELECT predicted, NULL FROM scored)
    GROUP BY class)
SELECT *, (SELECT avg((label = predicted)::INTEGER) FROM scored) AS accuracy, avg(f1) OVER () AS macro_f1
FROM classes"""


def _adjusted_sentiment_sql(probability_col: str) -> str:
    return f"""CASE WHEN {seeded_random_sql(42, "msg_id")} >= abs({probability_col}) THEN raw_sentiment
        WHEN {probability_col} > 0 THEN 'Positive' ELSE 'Negative' END"""


def adjusted_articles_sql(forecasts: str, articles: str = ARTICLES) -> str:
    """Build SQL for articles with their sentiment labels before and after adjustment using ``forecasts``."""
    scores = text_scores_sql(
        f"(SELECT msg_id AS id, description AS text FROM {articles} WHERE text IS NOT NULL)",
        "msg_id",
    )
    labelled = f"(SELECT * FROM {articles} JOIN ({scores}) USING (msg_id) WHERE published_at IS NOT NULL)"
    return f"""(
        SELECT *, {_adjusted_sentiment_sql("move_probability")} AS sentiment FROM {_join_forecast_moves_sql(labelled, "published_at", forecasts)})"""


NUDGE_EFFECT = f"""
SELECT day, count(*) AS total, move_probability,
    count(*) FILTER (sentiment = 'Positive' AND raw_sentiment <> 'Positive') AS to_positive,
    count(*) FILTER (sentiment = 'Negative' AND raw_sentiment <> 'Negative') AS to_negative,
    {sentiment_ratio_sql("raw_sentiment")} AS raw_ratio, {sentiment_ratio_sql("sentiment")} AS sentiment_ratio
FROM {adjusted_articles_sql(KEYED_RECORDS)} GROUP BY day, move_probability"""

RESCORED_NEWS = f"""
SELECT msg_id, raw_sentiment,
    CASE WHEN known_at <= retrieved_at THEN move_probability ELSE 0 END AS live_probability,
    {_adjusted_sentiment_sql("live_probability")} AS live_sentiment, move_probability, sentiment,
    sentiment <> live_sentiment AS changed
FROM {adjusted_articles_sql(KEYED_RECORDS)}"""
