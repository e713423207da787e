"""Approximate statistics for tables too large to rank or deduplicate exactly.

Each uses a mergeable sketch of bounded size with a documented error. All rows are scanned, without sampling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    unix_micros,
    when,
)

from tickmood.functions.documents import to_json_object
from tickmood.functions.times import to_local_date
from tickmood.operators.bars import valid_trades
from tickmood.operators.lookup import lookup
from tickmood.operators.series import TRAIN_FRACTION
from tickmood.operators.text import term_rows
from tickmood.workspace import checkpoint_dataframe

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_REGISTER_BITS = 14
# Number of tasks that merge term sketches, so that no single task merges those of all partitions.
TERM_SKETCH_GROUPS = 64


def split_cutoffs(trades: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Estimate each symbol's train/test cutoff time at the ``fraction`` quantile, with exact counts per split."""
    trade_times = valid_trades(trades).select(
        "symbol", "seq", "time", unix_micros("time").cast("double").alias("at")
    )
    cutoffs = trade_times.groupBy("symbol").agg(
        percentile_approx("at", fraction, QUANTILE_ACCURACY).alias("cut")
    )
    is_train = col("at") <= col("cut")
    return (
        lookup(trade_times, checkpoint_dataframe(cutoffs), ["symbol"])
        .groupBy("symbol")
        .agg(
            count("*").alias("n_trades"),
            F.max(when(is_train, col("time"))).alias("cutoff"),
            count_if(is_train).alias("n_train"),
            count_if(~is_train).alias("n_test"),
        )
    )


def daily_price_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the exact trade count and price range, and approximate price quantiles, per symbol and UTC day."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = percentile_approx("price", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        valid_trades(trades)
        .groupBy("symbol", to_local_date("time").alias("day"))
        .agg(
            count("*").alias("n_trades"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_terms(
    cleaned: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find all terms with a relative frequency of at least ``share``, and none below ``share - error``.

    Runs in one pass without shuffling the long tail of rare bigrams. A sketch tracking ``4 * top_k`` items has
    a count error below ``1 / top_k`` of its input size and retains every term above that frequency, so
    ``est_count`` is within ``error / 2 * total_terms`` of the true count.
    """
    top_k = math.ceil(4 / error)
    top_terms = call_function("approx_top_k", col("term"), lit(top_k), lit(4 * top_k))
    bucketed = term_rows(cleaned).withColumn(
        "sketch", spark_partition_id() % TERM_SKETCH_GROUPS
    )
    sketches = checkpoint_dataframe(
        bucketed.groupBy("sketch").agg(top_terms.alias("top"), count("*").alias("n"))
    )
    estimates = (
        sketches.select(inline("top"))
        .groupBy(col("item").alias("term"))
        .agg(F.sum("count").alias("est_count"))
    )
    with_total = estimates.withColumn(
        "total_terms", sketches.select(F.sum("n")).scalar()
    )
    return with_total.where(
        col("est_count") >= (share - error / 2) * col("total_terms")
    )


def distinct_stories(news: DataFrame) -> DataFrame:
    """Count articles and estimate distinct stories and sources per UTC day, per month and overall (``all``).

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    story_key = to_json_object(
        "source", "title", unix_micros("date_time").alias("date_time")
    )
    # Sketches ignore empty strings, so prefix the source with a quote. A null source stays null and is ignored.
    source_key = concat(lit("'"), "source")
    daily_sketches = (
        news.where(isnotnull("date_time"))
        .groupBy(to_local_date("date_time").cast("string").alias("day"))
        .agg(
            count("*").alias("n_articles"),
            hll_sketch_agg(story_key, DISTINCT_REGISTER_BITS).alias("stories"),
            hll_sketch_agg(source_key, DISTINCT_REGISTER_BITS).alias("sources"),
        )
    )
    periods = array("day", substring_index("day", "-", 2), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            hll_sketch_estimate(hll_union_agg("stories")).alias("est_stories"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("est_sources"),
        )
    )
