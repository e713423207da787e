"""Corpus preparation pipeline: quality filtering, exact deduplication, near deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. The three filtering stages
preserve all input columns, regardless of their names. Empty input produces empty output. Stages that send text to
Python set a small Arrow batch size as the session default to keep executor memory usage stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmood.llm.exact_dedup import drop_exact_duplicates
from tickmood.llm.frames import use_small_batches
from tickmood.llm.jaccard_join import drop_near_duplicates
from tickmood.llm.packing import write_sequences
from tickmood.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    learned_quality_score,
    tokenize_and_pack,
)
from tickmood.sources.tables import table_path
from tickmood.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    The classifier is trained on the labels in ``sf_dir``. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    return docs.where(learned_quality_score(spark, sf_dir) >= MIN_QUALITY_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty.

    Keeps the row with the longest text, breaking ties by lowest ID. Fully identical rows are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Rows with no words or a null ID are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and sequence position.

    Null text produces a single end-of-text token. Duplicate rows are packed once per occurrence.
    """
    use_small_batches(spark)
    return tokenize_and_pack(docs, "ids")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def write_training_data(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write padded sequences to a new directory, ready for a data loader."""
    write_sequences(run(spark, sf_dir), output, SEQUENCE_TOKENS, pad_id=0)
