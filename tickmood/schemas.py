"""Explicit schemas for all data read from storage. Schema inference is never used.

Timestamps are UTC instants. IDs reflect arrival or file order, which may differ from time order, and act as tiebreakers.
"""

# Raw feeds and topics.
TRADE_FRAMES_SCHEMA = "frame_id bigint, received_at timestamp, payload string"
ARTICLE_PAGES_SCHEMA = "page_id bigint, retrieved_at timestamp, body string"
MESSAGES_SCHEMA = "msg_id bigint, sent_at timestamp, payload string"
KEYED_MESSAGES_SCHEMA = f"{MESSAGES_SCHEMA}, key string, correction boolean, day date"
ARTICLES_SCHEMA = (
    "msg_id bigint, title string, description string, date_time string, source string, "
    "retrieved_at timestamp"
)
SEARCHABLE_ARTICLES_SCHEMA = f"{ARTICLES_SCHEMA}, lang string, popularity bigint"

# Prices.
TRADES_SCHEMA = "seq bigint, symbol string, ts timestamp, received_at timestamp, price double, volume double"
TRADE_TABLE_SCHEMA = f"{TRADES_SCHEMA}, frame_id bigint, pos int"
BARS_SCHEMA = (
    "symbol string, trade_date date, bar_time timestamp, price double, volume double, n_trades bigint, "
    "last_time timestamp, last_seq bigint, last_pos int"
)
BAR_TABLE_SCHEMA = f"{BARS_SCHEMA}, n_loads int"
TOPIC_BARS_SCHEMA = (
    "msg_id bigint, symbol string, price double, volume double, bar_time timestamp"
)
FORECASTS_SCHEMA = (
    "row_id bigint, symbol string, ts timestamp, price double, prediction_time timestamp, "
    "predicted_price double, volume double"
)
FORECAST_TABLE_SCHEMA = (
    f"{FORECASTS_SCHEMA}, trade_date date, model string, origin string, differs boolean"
)
ARCHIVE_LINES_SCHEMA = "line_id bigint, line string"
PRICE_HISTORY_SCHEMA = "line_id bigint, symbol string, date_text string, open_price double, close_price double"

# News.
NEWS_SCHEMA = (
    "news_id string, title string, description string, date_time timestamp, source string, "
    "retrieved_at timestamp, sentiment string"
)
NEWS_TABLE_SCHEMA = (
    f"{NEWS_SCHEMA}, msg_id bigint, raw_sentiment string, move_probability double, live_probability double, "
    "live_sentiment string, copies bigint, n_labels bigint"
)
UNIQUE_ARTICLES_SCHEMA = f"{ARTICLES_SCHEMA}, article_id string"
STORY_FETCHES_SCHEMA = (
    "source string, title string, published_at timestamp, description string, retrieved_at timestamp, "
    "page_id bigint, pos int"
)
STORIES_SCHEMA = (
    "source string, title string, published_at timestamp, description string, first_retrieved timestamp, "
    "last_retrieved timestamp, n_pages bigint"
)

# Report tables.
DAILY_SNAPSHOT_SCHEMA = (
    "symbol string, day date, ts timestamp, price double, predicted_price double, "
    "prediction_time timestamp, total_volume double, n_rows bigint, row_id bigint"
)
PRICE_DAYS_SCHEMA = (
    "symbol string, day date, ts timestamp, row_id bigint, price double, total_volume double, "
    "prediction_time timestamp, forecast_id bigint, predicted_price double"
)
DAILY_SENTIMENT_SCHEMA = "day date, total bigint, positive bigint, negative bigint, neutral bigint, sentiment_ratio double"
OVERVIEW_SCHEMA = (
    "symbol string, day date, actual_price double, predicted_price double, total_volume double, "
    "positive bigint, negative bigint, neutral bigint, sentiment_ratio double"
)

# Training.
LABELLED_NEWS_SCHEMA = "line_id bigint, sentiment string, text string"
LEXICON_SCHEMA = "word string, lemma string, is_stop boolean, w_negative int, w_neutral int, w_positive int"
VOCABULARY_SCHEMA = "term string, term_index int, term_count bigint, doc_count bigint"
WORD_INDEX_SCHEMA = "word string, word_id int, word_count bigint"
WORD_VECTORS_SCHEMA = "word_id int, vector array<double>"
SEQUENCES_SCHEMA = "msg_id bigint, sequence array<int>"
SEQUENCE_LABELS_SCHEMA = "msg_id bigint, n_words int, pooled array<double>, scores array<double>, raw_sentiment string"
SCALERS_SCHEMA = "symbol string, low double, high double"
COEFFICIENTS_SCHEMA = (
    "symbol string, weights array<double>, intercept double, bends array<double>"
)
RUN_LOG_SCHEMA = "line_id bigint, symbol string, line string"
RUNS_SCHEMA = (
    "line_id bigint, symbol string, run_seq int, run_date date, model_path string, scaler_path string, "
    "train_samples bigint, rmse double"
)
POINTERS_SCHEMA = "symbol string, model_path string"
DECISIONS_SCHEMA = (
    "symbol string, run_date date, n_train bigint, n_test bigint, naive_rmse double, rmse double, "
    "prior_rmse double, promoted boolean, current_model string, current_run date"
)

# Schemas of the Parquet tables in a data directory, keyed by table name.
DATASET_SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "trade_frames": TRADE_FRAMES_SCHEMA,
    "bar_messages": MESSAGES_SCHEMA,
    "forecast_store": FORECASTS_SCHEMA,
    "archive_lines": ARCHIVE_LINES_SCHEMA,
    "price_history": PRICE_HISTORY_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "article_pages": ARTICLE_PAGES_SCHEMA,
    "article_messages": SEARCHABLE_ARTICLES_SCHEMA,
    "news_store": NEWS_SCHEMA,
    "labelled_news": LABELLED_NEWS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return list(parse_column_types(schema))
