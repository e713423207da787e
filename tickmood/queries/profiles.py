"""Approximate profiling queries for tables too large for exact ranking or deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmood.operators.sketches import (
    daily_price_quantiles,
    distinct_stories,
    frequent_terms,
    split_cutoffs,
)
from tickmood.queries.text import clean_article_text
from tickmood.sources.tables import load_table


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp for a 75/25 split of each symbol's trades, with exact row counts per split."""
    return split_cutoffs(load_table(spark, data_dir, "trades"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily price range and approximate quantiles to reveal outliers that would skew a scaler."""
    return daily_price_quantiles(load_table(spark, data_dir, "trades"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unigrams and bigrams with a frequency of at least 0.1% in incoming articles."""
    return frequent_terms(clean_article_text(spark, data_dir))


def approx_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct story and source counts per day, per month and overall, alongside article totals."""
    return distinct_stories(load_table(spark, data_dir, "news_store"))
