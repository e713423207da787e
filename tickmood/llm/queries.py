"""Queries that run each operator in this package with production settings on a data directory or DataFrame."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from tickmood.llm.arrays import Ragged
from tickmood.llm.conversation_repair import repair_conversations
from tickmood.llm.exact_dedup import find_exact_duplicates
from tickmood.llm.jaccard_join import jaccard_components
from tickmood.llm.main_text import extract_main_text, fit_labeller
from tickmood.llm.packing import pack_documents
from tickmood.llm.periodic_runs import with_periodic_runs
from tickmood.llm.quality import fit_quality_classifier, quality_score
from tickmood.llm.quality_rules import with_quality_rules
from tickmood.llm.sentence_pieces import encode_pieces
from tickmood.llm.sharding import shard_documents
from tickmood.llm.token_store import read_token_store, write_token_store
from tickmood.llm.tokens import tokenizer_file
from tickmood.llm.top_k import quantize, top_k_search
from tickmood.llm.warc import read_warc, write_warc
from tickmood.sources.tables import table_path
from tickmood.workspace import new_scratch_path

SEQUENCE_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        _table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    vectors_df = quantize(_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k_search(vectors_df.where("vec_id % 100 = 0"), vectors_df, k=10)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size. Null text is checksummed as empty."""
    return shard_documents(_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def learned_quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Train on the labels in ``data_dir``, excluding a 20% holdout, and return a quality score column for ``text``."""
    train_labels_df = _table(spark, data_dir, "labels").where(~_is_held_out())
    return quality_score(
        spark,
        fit_quality_classifier(_table(spark, data_dir, "documents"), train_labels_df),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = _table(spark, data_dir, "documents").select(
        "doc_id",
        _is_held_out().alias("held_out"),
        learned_quality_score(spark, data_dir).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def tokenize_and_pack(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Tokenize with byte-level BPE and return each packed chunk's position, checksum and ``passthrough_cols``."""
    columns = [crc32("ids").alias("ids_crc32"), *passthrough_cols]
    return pack_documents(
        docs,
        tokenizer_file("byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        end_id=0,
        carried=columns,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return tokenize_and_pack(_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read them back with the recovery reader."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(_table(spark, data_dir, "pages"), warc_path, revisit_from_bytes=1000)
    records_df = read_warc(spark, warc_path).records
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC and read back each document's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "token-store")
    write_token_store(
        _table(spark, data_dir, "documents"),
        store_path,
        tokenizer_file("word_bpe_49k.json"),
        end_id=1,
    )

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(row.astype("<u4")) for row in Ragged.of_lists(ids)], pa.int64()
        )

    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing navigation, ads, comments and markup."""
    extracted_df = extract_main_text(_table(spark, data_dir, "pages"), fit_labeller())
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids, decoded text and byte spans."""
    model_path = tokenizer_file("piece_bpe_32k.model")
    return encode_pieces(
        _table(spark, data_dir, "documents"), model_path, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("begins", "ends").alias("spans_xxhash64"),
    )


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the errors, minimum-cost repair and repaired output hash for each ``conv_id`` in ``conversations``.

    Conversations with no rows in ``turns`` have no errors and an empty repair.
    """
    report_df = repair_conversations(turns).digested_report.withColumnRenamed(
        "conv_id", "reported"
    )
    conv_ids_df = conversations.select("conv_id").distinct()
    summary_df = conv_ids_df.join(
        report_df, col("conv_id").eqNullSafe(col("reported")), "left"
    ).drop("reported")
    string_defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return summary_df.fillna(dict.fromkeys(summary_df.columns[1:], 0) | string_defaults)


def run_summary(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs and its longest one, with digests of all and of the collapsed text."""
    runs_df = with_periodic_runs(docs.select("doc_id", "text"))
    longest_position = array_position("runs.length", array_max("runs.length")).cast(
        "int"
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", get("runs", longest_position - 1)).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line and document quality rules and return each document's metrics, result and cleaned text hash."""
    results_df = with_quality_rules(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    other_cols = [
        name
        for name in results_df.columns
        if name not in [*leading_cols, "text", "clean_text"]
    ]
    return results_df.select(
        *leading_cols, *other_cols, sha2("clean_text", 256).alias("clean_sha256")
    )
