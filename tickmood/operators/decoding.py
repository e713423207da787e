"""Decode raw feed frames, topic messages, archive lines and search responses into typed rows.

Decoders work row by row, so they support both streaming and batch input, and they never fail on bad records.
Invalid rows are flagged rather than dropped: ``status`` is ``ok`` or the rejection reason, and ``raw`` holds
the text of a rejected row.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    posexplode_outer,
    struct,
    timestamp_millis,
    to_json,
    when,
)

from tickmood.functions.columns import with_pushdown_barrier
from tickmood.functions.documents import (
    JsonField,
    integer_of,
    is_object,
    get_variant_field,
    number_of,
    parse_elements,
    parse_record,
    text_of,
)
from tickmood.functions.times import parse_time

OK = "ok"

# The JSON fields of each record type, keyed by output column name.
BAR_MEMBERS = {
    "symbol": JsonField("symbol", text_of),
    "price": JsonField("price", number_of),
    "volume": JsonField("volume", number_of),
    "bar_time": JsonField("@timestamp", parse_time),
}
ARCHIVED_PRICE_MEMBERS = {
    "symbol": JsonField("symbol", text_of),
    "ts": JsonField("timestamp", parse_time),
    "price": JsonField("price", number_of),
}
ARCHIVED_FORECAST_MEMBERS = {
    **ARCHIVED_PRICE_MEMBERS,
    "prediction_time": JsonField("prediction_time", parse_time),
    "predicted_price": JsonField("predicted_price", number_of),
    "volume": JsonField("volume", number_of),
    "row_id": JsonField("row_id", integer_of),
}
ARTICLE_MEMBERS = {
    **{
        name: JsonField(name, text_of)
        for name in ["title", "description", "date_time", "source"]
    },
    "retrieved_at": JsonField("retrieved_at", parse_time),
}

_TRADE_SCHEMA = "s variant, p variant, v variant, t variant"
_ARTICLE_SCHEMA = "title variant, description variant, publishedAt variant, source struct<name: variant>"

# The last millisecond of the year 9999.
_LATEST_TRADE_MILLIS = 253_402_300_799_999


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed decoding or validation, without ``status`` and ``raw``."""
    return df.where(col("status") == OK).drop("status", "raw")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed decoding or validation, with ``status`` renamed to ``reason``."""
    return df.where(col("status") != OK).withColumnRenamed("status", "reason")


def status_counts(**feeds: DataFrame) -> DataFrame:
    """Count rows per named ``feed`` and ``status``, with each count's ``share`` of its feed."""
    statuses = (
        df.select(lit(feed).alias("feed"), "status") for feed, df in feeds.items()
    )
    counts = (
        functools.reduce(DataFrame.union, statuses)
        .groupBy("feed", "status")
        .agg(count("*").alias("n_rows"))
    )
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("feed"))
    )


def _any_null(*names: str) -> Column:
    return greatest(*(isnull(name) for name in names))


def _project_once(df: DataFrame, kept: list[str], **fields: Column) -> DataFrame:
    """Select the ``kept`` columns and expensive ``fields``, evaluating each once regardless of downstream filters."""
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return df.select(*kept, inline(array(record)))


def _parse_records(
    df: DataFrame, json_col: str, fields: dict[str, JsonField], **flags: Column
) -> DataFrame:
    """Parse a flat JSON record into columns, adding ``malformed`` and any extra ``flags``."""
    parsed = df.withColumn(
        "record", with_pushdown_barrier(parse_record(json_col, fields.values()))
    )
    values = {name: field.value("record") for name, field in fields.items()}
    return _project_once(
        parsed, df.columns, malformed=isnull("record"), **values, **flags
    )


def _elements(
    df: DataFrame, kept: list[str], json_col: str, array_field: str, element_schema: str
) -> DataFrame:
    """Explode a JSON array field. A document with no elements produces one row with a null ``pos``."""
    parsed = df.withColumn(
        "document",
        with_pushdown_barrier(parse_elements(json_col, array_field, element_schema)),
    )
    elements = col("document")[array_field]
    # Drop unneeded raw text before exploding, to avoid copying it to every element.
    flagged = parsed.select(
        *kept,
        isnull("document").alias("malformed"),
        when(coalesce(array_size(elements), lit(0)) == 0, col(json_col)).alias("raw"),
        elements.alias("listed"),
    )
    return flagged.select(
        *kept, "malformed", "raw", posexplode_outer("listed").alias("pos", "element")
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode each frame into one row per element of its ``data`` array, or a single row if it has none.

    ``ts`` is the venue's trade time, or the receipt time if that is missing or out of range. Rejection reasons:
    ``malformed``, ``no_trades`` (pings and errors), ``not_stamped`` and ``bad_trade``.
    """
    element = col("element")
    trades = _project_once(
        _elements(
            frames, ["frame_id", "received_at"], "payload", "data", _TRADE_SCHEMA
        ),
        ["frame_id", "pos", "received_at", "malformed", "raw", "element"],
        symbol=text_of(get_variant_field(element, "s")),
        price=number_of(get_variant_field(element, "p")),
        volume=number_of(get_variant_field(element, "v")),
        millis=integer_of(get_variant_field(element, "t")),
    )
    status = (
        when(col("malformed"), "malformed")
        .when(isnull("pos"), "no_trades")
        .when(isnull("received_at"), "not_stamped")
        .when(_any_null("symbol", "price", "volume"), "bad_trade")
        .otherwise(OK)
    )
    trade_time = when(
        col("millis").between(0, _LATEST_TRADE_MILLIS), timestamp_millis("millis")
    )
    return trades.select(
        "frame_id",
        "pos",
        "symbol",
        coalesce(trade_time, "received_at").alias("ts"),
        "received_at",
        "price",
        "volume",
        status.alias("status"),
        when(status != OK, coalesce("raw", to_json(element))).alias("raw"),
    )


def decode_bar_messages(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each message into one row, keeping ``passthrough_cols``. The four bar fields are null if it is rejected.

    Rejection reasons, in order of precedence: ``malformed``, ``missing_field`` and ``bad_value``. A message that its
    topic flags as a ``correction`` is not a new bar, and is rejected with that reason.
    """
    incomplete = greatest(
        *(field.is_missing("record") for field in BAR_MEMBERS.values())
    )
    is_valid = ~_any_null(*BAR_MEMBERS)
    reason = when(col("malformed"), "malformed").when(
        col("incomplete"), "missing_field"
    )
    if "correction" in messages.columns:
        is_valid, reason = is_valid & ~col("correction"), reason.when(
            col("correction"), "correction"
        )
    return _parse_records(
        messages, "payload", BAR_MEMBERS, incomplete=incomplete
    ).select(
        "msg_id",
        when(is_valid, OK).otherwise(reason.otherwise("bad_value")).alias("status"),
        *(when(is_valid, col(name)).alias(name) for name in BAR_MEMBERS),
        when(~is_valid, col("payload")).alias("raw"),
        *passthrough_cols,
    )


def valid_bars(messages: DataFrame) -> DataFrame:
    """Return a topic's valid bars, deduplicating redelivered messages."""
    return accepted(decode_bar_messages(messages)).distinct()


def decode_archive_lines(
    lines: DataFrame, fields: dict[str, JsonField] = ARCHIVED_FORECAST_MEMBERS
) -> DataFrame:
    """Decode each non-blank line into one row. An unparseable field is null and does not affect the other fields.

    Rejection reasons: ``malformed``, and ``incomplete`` for a record missing its symbol, timestamp or price.
    """
    records = _parse_records(
        lines.where(col("line").rlike(r"[^ \t\r\n]")), "line", fields
    )
    reason = when(col("malformed"), "malformed").when(
        _any_null(*ARCHIVED_PRICE_MEMBERS), "incomplete"
    )
    raw = when(reason.isNotNull(), col("line")).alias("raw")
    return records.select("line_id", reason.otherwise(OK).alias("status"), *fields, raw)


def decode_article_pages(pages: DataFrame) -> DataFrame:
    """Decode each response into one row per element of its ``articles`` array, or a single row if it has none.

    A missing or non-string field is null and does not reject the row. Rejection reasons: ``malformed``,
    ``no_articles`` (errors and empty results) and ``not_an_article``.
    """
    articles = _elements(
        pages, ["page_id", "retrieved_at"], "body", "articles", _ARTICLE_SCHEMA
    )
    element = col("element")
    status = (
        when(col("malformed"), "malformed")
        .when(isnull("pos"), "no_articles")
        .when(is_object(element), OK)
        .otherwise("not_an_article")
    )
    return articles.select(
        "page_id",
        "pos",
        text_of(get_variant_field(element, "title")).alias("title"),
        text_of(get_variant_field(element, "description")).alias("description"),
        text_of(get_variant_field(element, "publishedAt")).alias("date_time"),
        text_of(get_variant_field(element, "source.name")).alias("source"),
        "retrieved_at",
        status.alias("status"),
        when(status != OK, coalesce("raw", to_json(element))).alias("raw"),
    )


def decode_article_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages into articles, using the message key as ``news_id``. Unparseable fields are null."""
    articles = _parse_records(messages, "payload", ARTICLE_MEMBERS)
    key = col("key") if "key" in messages.columns else lit(None)
    # Only the collector's keys identify an article. Other producers may use arbitrary message keys.
    news_id = when(key.rlike(r"^-?\d+:\d+$"), key).otherwise(
        col("msg_id").cast("string")
    )
    timestamped = articles.withColumn(
        "retrieved_at", coalesce("retrieved_at", "sent_at")
    )
    return timestamped.select("msg_id", *ARTICLE_MEMBERS, news_id.alias("news_id"))
