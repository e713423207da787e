"""Check the built-in queries on the sample data against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import html
import itertools
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_results_equal, records, rows
from tests.llm.test_sharding import group_by_shard
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, reference_token_ids
from tickmood.llm import queries, queries_sql
from tickmood.llm.tokens import tokenizer_file

SQL = {
    queries.ngram_jaccard_join: queries_sql.JACCARD_COMPONENTS,
    queries.exact_dedup: queries_sql.EXACT_DUPLICATES,
    queries.exact_top_k: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.quality_rule_verdicts: queries_sql.QUALITY_RULE_RESULTS,
}

pytestmark = pytest.mark.parametrize("data", ["sample"])


@pytest.fixture
def texts(data_dir):
    return dict(rows(pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("query", SQL)
def test_result_matches_sql(query, result, data_dir):
    assert_results_equal(result, run_corpus_sql(SQL[query], data_dir))


@pytest.mark.parametrize("query", [queries.quality_rule_verdicts])
def test_rule_metrics_match_sql_and_filtering_agrees_with_labels(result, data_dir):
    expected = run_corpus_sql(queries_sql.TEXT_MEASURES, data_dir)
    assert_results_equal(result.select(expected.column_names), expected)
    labels = dict(
        rows(pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", "quality")
    )
    eval_rows = [
        row
        for row in records(result)
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    retention_rates = [
        np.mean([row["kept"] for row in eval_rows if labels[row["doc_id"]] == label])
        for label in (0, 1)
    ]
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.99


@pytest.mark.parametrize("query", [queries.balanced_shards])
def test_shard_imbalance_is_bounded_by_largest_document(result, texts):
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert rows(result, "doc_id", "size", "text_crc32") == expected
    sizes = np.array(
        [sum(row["size"] for row in shard) for shard in group_by_shard(result).values()]
    )
    assert len(sizes) == 40 and abs(sizes - sizes.mean()).max() <= max(
        size for _, size, _ in expected
    )


@pytest.mark.parametrize("query", [queries.quality_scores])
def test_held_out_accuracy_meets_threshold(result, texts, data_dir):
    assert rows(result, "doc_id", "held_out") == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts
    ]
    labels = dict(
        rows(pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", "quality")
    )
    held_out = [
        row for row in records(result) if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )


@pytest.mark.parametrize("query", [queries.packed_sequences])
def test_packed_sequences_cover_all_tokens_with_little_padding(result, texts):
    encoded = zip(texts, reference_token_ids(BYTE_BPE, texts.values(), 0))
    expected = [
        (doc_id, i, checksum(ids[i : i + 1024]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 1024)
    ]
    assert rows(result, "doc_id", "start", "ids_crc32") == expected
    sequence_lengths = np.bincount(result["sequence_id"], result["length"])
    assert sequence_lengths.max() <= 1024 and sequence_lengths.mean() > 0.99 * 1024


@pytest.mark.parametrize("query", [queries.token_store_round_trip])
def test_stored_ids_match_reference_tokenizer(result, texts):
    ids = reference_token_ids(WORD_BPE, texts.values(), 1)
    offsets = itertools.accumulate(map(len, ids), initial=0)
    assert rows(result) == list(zip(texts, offsets, map(len, ids), map(checksum, ids)))


@pytest.mark.parametrize("query", [queries.html_main_text])
def test_main_text_matches_article_element(result, data_dir):
    expected = []
    for page_id, url, markup in rows(pq.read_table(f"{data_dir}/pages.parquet")):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(result) == expected


@pytest.mark.parametrize("query", [queries.sentencepiece_round_trip])
def test_piece_digests_match_sentencepiece(result, texts):
    processor = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    expected = []
    for doc_id, ids in zip(texts, processor.encode(list(texts.values()))):
        hash_inputs = ",".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert rows(result.drop("spans_xxhash64")) == expected
    assert len(set(rows(result, "ids_sha256", "spans_xxhash64"))) == len(
        set(rows(result, "ids_sha256"))
    )
