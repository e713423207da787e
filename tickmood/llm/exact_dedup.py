"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013):

1. Each partition sorts short fingerprints of its texts and sends each range, compressed, to that range's owner.
2. The owner replies to each message with a bitmap of the fingerprints that it saw more than once.
3. Only the flagged rows, the duplicate candidates, are grouped by content. This rules out fingerprint collisions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Null text is treated as empty. Each
group keeps the row with the most code points, breaking ties by smallest id, with null ids last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from tickmood.llm.fingerprint_exchange import Exchange
from tickmood.llm.frames import select_id_and_text, quoted
from tickmood.operators.lookup import lookup
from tickmood.workspace import checkpoint_dataframe

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(
    docs: DataFrame,
    false_suspects: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Exactly one row per group is kept, even if entire rows are identical. The digest is computed on the text with
    whitespace removed. Other columns are ignored, and empty input gives empty output. ``false_suspects`` is the
    false positive rate: the fraction of unique texts verified unnecessarily. It trades message size against
    shuffle volume and never affects the result.
    """
    digests = _compute_digests(docs, id_col, text_col)
    exchange = Exchange.of(digests, false_suspects)
    candidates = select_id_and_text(
        _split_duplicate_candidates(docs, exchange, text_col)[0], id_col, text_col
    )
    verified = candidates.groupBy(_remove_whitespace(col("text")).alias("content")).agg(
        count("*").alias("group_size"),
        F.min(_dedup_sort_key(length("text"), col("doc_id"))).alias("best"),
    )
    # Break ties between identical rows by row number.
    first_rows = (
        exchange.suspects(digests)
        .groupBy("text_sha256")
        .agg(
            min_by(
                "row", struct(_dedup_sort_key(col("n_chars"), col("doc_id")), "row")
            ).alias("keep_row"),
            count("*").alias("n_rows"),
        )
    )
    collision_error = raise_error(
        concat(lit("different texts share the SHA-256 digest "), col("text_sha256"))
    )
    duplicate_groups = (
        verified.select(
            sha2("content", 256).alias("text_sha256"),
            "group_size",
            col("best.id").alias("keep_id"),
        )
        .join(first_rows, "text_sha256")
        .where(
            when(col("n_rows") == col("group_size"), col("group_size") > 1).otherwise(
                collision_error
            )
        )
    )
    is_unique = col("group_size").isNull()
    return lookup(
        digests, checkpoint_dataframe(duplicate_groups.drop("n_rows")), ["text_sha256"]
    ).select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    false_suspects: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    candidates, unique_docs = _split_duplicate_candidates(
        docs,
        Exchange.of(_compute_digests(docs, id_col, text_col), false_suspects),
        text_col,
    )
    text = coalesce(col(text_col), lit(""))
    best_row = min_by(
        struct(*map(quoted, docs.columns)), _dedup_sort_key(length(text), col(id_col))
    )
    return unique_docs.union(
        candidates.groupBy(_remove_whitespace(text))
        .agg(best_row.alias("best"))
        .select("best.*")
    )


def _remove_whitespace(text: Column) -> Column:
    for char in _WHITE_SPACE:
        text = replace(text, lit(char))
    return text


def _digest(text: Column) -> Column:
    return sha2(_remove_whitespace(text), 256)


def _dedup_sort_key(n_chars: Column, doc_id: Column) -> Column:
    return struct(
        (-n_chars).alias("shortness"),
        doc_id.isNull().alias("nameless"),
        doc_id.alias("id"),
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute one digest row per document, checkpointed to keep partitions and row numbers stable across retries."""
    return checkpoint_dataframe(
        select_id_and_text(docs, id_col, text_col).select(
            spark_partition_id().alias("sender"),
            monotonically_increasing_id().alias("row"),
            "doc_id",
            length("text").alias("n_chars"),
            _digest(col("text")).alias("text_sha256"),
        )
    )


def _split_duplicate_candidates(
    docs: DataFrame, exchange: Exchange, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split into duplicate candidates and unique documents, using per-partition bitmaps to avoid shuffling text."""
    is_candidate = exchange.is_suspect(
        _digest(coalesce(docs[text_col].cast("string"), lit("")))
    )
    return docs.where(is_candidate), docs.where(~is_candidate)
