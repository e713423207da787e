"""Day-over-day moves in the price forecast, and their relationship to news sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickmood.functions.columns import first_row
from tickmood.functions.labels import (
    NEGATIVE,
    POSITIVE,
    SentimentAdjustment,
    sentiment_ratio,
    sentiment_count_columns,
)
from tickmood.functions.numbers import is_finite
from tickmood.functions.times import to_local_date
from tickmood.operators.bars import filter_symbols
from tickmood.operators.news import daily_sentiment, news_id
from tickmood.operators.series import day_order_window, last_price_series

MIN_CORRELATION_DAYS = 3


def first_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the first finite ``predicted_price`` and its ``ts`` per symbol and UTC day; the lowest id breaks ties."""
    valid_forecasts = forecasts.where(
        isnotnull("symbol") & isnotnull("ts") & is_finite("predicted_price")
    )
    daily_first = valid_forecasts.groupBy(
        "symbol", to_local_date("ts").alias("day")
    ).agg(first_row("ts", "row_id", "predicted_price").alias("first"))
    return daily_first.select("symbol", "day", "first.ts", "first.predicted_price")


def forecast_moves(
    forecasts: DataFrame, adjustment: SentimentAdjustment = SentimentAdjustment()
) -> DataFrame:
    """Return the first forecast per symbol and day, the next calendar day's, and the ``change`` between them.

    A day has a row if either forecast exists. ``known_at`` is the timestamp of the later of the two.
    """
    exploded = first_forecasts(forecasts).withColumn("days_back", explode(lit([0, 1])))
    is_next = col("days_back") == 1
    pairs = exploded.groupBy("symbol", date_sub("day", "days_back").alias("day")).agg(
        F.max(when(~is_next, col("predicted_price"))).alias("first_forecast"),
        F.max(when(is_next, col("predicted_price"))).alias("next_forecast"),
        F.max("ts").alias("known_at"),
    )
    moves = pairs.withColumn("change", col("next_forecast") - col("first_forecast"))
    return moves.withColumn("move_probability", adjustment.probability("change"))


def move_bounds(
    forecasts: DataFrame, adjustment: SentimentAdjustment = SentimentAdjustment()
) -> DataFrame:
    """Find each symbol's largest rise and fall, earliest on ties, and count moves outside the ``adjustment`` bounds."""
    change = col("change")
    extremes = (
        forecast_moves(forecasts)
        .where(change.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("n_moves"),
            F.min(when(change > 0, struct(-change, "day", change))).alias("rise"),
            F.min(when(change < 0, struct(change, "day"))).alias("fall"),
            count_if(~change.between(adjustment.lowest, adjustment.highest)).alias(
                "n_beyond"
            ),
        )
    )
    return extremes.select(
        "symbol",
        "n_moves",
        col("rise.change").alias("highest"),
        col("rise.day").alias("highest_day"),
        col("fall.change").alias("lowest"),
        col("fall.day").alias("lowest_day"),
        "n_beyond",
    )


def with_price_move(
    articles: DataFrame,
    time_col: str,
    forecasts: DataFrame,
    symbol: str,
    adjustment: SentimentAdjustment = SentimentAdjustment(),
) -> DataFrame:
    """Add each article's publish ``day`` and that day's move for ``symbol``. A missing move has probability 0."""
    moves = forecast_moves(filter_symbols(forecasts, [symbol]), adjustment).drop(
        "symbol"
    )
    # Safe to broadcast: one symbol has one narrow row per calendar day, regardless of the number of forecasts.
    joined = articles.withColumn("day", to_local_date(time_col)).join(
        broadcast(moves), "day", "left"
    )
    return joined.withColumn("move_probability", coalesce("move_probability", lit(0.0)))


def adjust_labels(
    articles: DataFrame,
    forecasts: DataFrame,
    symbol: str,
    adjustment: SentimentAdjustment = SentimentAdjustment(),
    as_of: str | None = None,
) -> DataFrame:
    """Add ``move_probability`` and the adjusted ``sentiment`` to articles that have a ``raw_sentiment``.

    The move looks ahead one day from ``published_at``. For point-in-time results, pass a timestamp column as
    ``as_of``: each article then uses only the forecasts made by that time, as it would in live scoring.
    """
    enriched = with_price_move(articles, "published_at", forecasts, symbol, adjustment)
    if as_of:
        is_known = col("known_at") <= col(as_of)
        enriched = enriched.withColumn(
            "move_probability", when(is_known, col("move_probability")).otherwise(0.0)
        )
    sentiment = adjustment.adjust(
        "raw_sentiment", "move_probability", news_id(articles)
    )
    return enriched.select(
        *articles.columns, "move_probability", sentiment.alias("sentiment")
    )


def label_adjustment_summary(adjusted_articles: DataFrame) -> DataFrame:
    """Count changed labels per publish day, with the sentiment ratio before and after the adjustment."""
    changed_to = when(col("sentiment") != col("raw_sentiment"), col("sentiment"))
    return adjusted_articles.groupBy(to_local_date("published_at").alias("day")).agg(
        count("*").alias("total"),
        F.max("move_probability").alias("move_probability"),
        count_if(changed_to == POSITIVE).alias("to_positive"),
        count_if(changed_to == NEGATIVE).alias("to_negative"),
        sentiment_ratio(*sentiment_count_columns("raw_sentiment")).alias("raw_ratio"),
        sentiment_ratio(*sentiment_count_columns("sentiment")).alias("sentiment_ratio"),
    )


def sentiment_return_correlation(
    news: DataFrame, forecasts: DataFrame, lags: tuple[int, ...] = (0, 1)
) -> DataFrame:
    """Compute the Pearson correlation of daily sentiment ratios with returns ``lag_days`` later, per symbol and lag.

    The correlation is null for fewer than three days, or if either series is constant.
    """
    is_consecutive = datediff("day", lag("day").over(day_order_window())) == 1
    day_return = when(
        is_consecutive, try_divide("price", lag("price").over(day_order_window())) - 1
    )
    returns = last_price_series(forecasts, "row_id").withColumn(
        "day_return", day_return
    )
    ratios = daily_sentiment(news).withColumn("lag_days", explode(lit(list(lags))))
    lagged = ratios.select(
        date_add("day", "lag_days").alias("day"), "lag_days", "sentiment_ratio"
    )
    # Safe to broadcast: the ratios have one narrow row per calendar day and lag.
    pairs = returns.where(isnotnull("day_return")).join(broadcast(lagged), "day")
    corr_cols = "sentiment_ratio", "day_return"
    is_defined = count("*") >= MIN_CORRELATION_DAYS
    for name in corr_cols:
        is_defined &= F.min(name) < F.max(name)
    pearson = try_divide(
        covar_pop(*corr_cols), stddev_pop(corr_cols[0]) * stddev_pop(corr_cols[1])
    )
    return pairs.groupBy("symbol", "lag_days").agg(
        count("*").alias("n_days"), when(is_defined, pearson).alias("correlation")
    )
