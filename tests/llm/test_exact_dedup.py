"""Test exact deduplication against a brute-force reference, and the Golomb coding used to exchange fingerprints."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text
from tickmood.llm import exact_dedup, golomb
from tickmood.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tickmood.llm.fingerprint_exchange import Exchange

WHITESPACE_DOCS = [
    (500, "a b"),
    (501, "a  b"),
    (502, " a\nb"),
    (503, "a b"),
    (504, "A b"),
    (None, "z"),
]
DOCS = [
    *make_edge_case_documents(),
    *WHITESPACE_DOCS,
    *((1000 + i, "a third of all rows") for i in range(40)),
]


def brute_force_duplicates(docs):
    groups, results = defaultdict(list), []
    for doc_id, text in docs:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    for normalized_text, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        results += [
            (*row, group[0][0], len(group), rank == 0, digest)
            for rank, row in enumerate(group)
        ]
    return results


@pytest.mark.parametrize("docs", [DOCS, []], ids=["odd rows", "no rows"])
def test_groups_match_brute_force_despite_fingerprint_collisions(docs, either_join):
    expected = [(doc_id, *rest) for doc_id, _, *rest in brute_force_duplicates(docs)]
    actual = rows(find_exact_duplicates(make_documents_df(docs), false_suspects=0.7))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(either_join):
    deduplicated_df = drop_exact_duplicates(make_documents_df(DOCS))
    assert deduplicated_df.dtypes == make_documents_df(DOCS).dtypes
    expected = [
        (doc_id, text)
        for doc_id, text, _, _, is_canonical, _ in brute_force_duplicates(DOCS)
        if is_canonical
    ]
    assert sorted(rows(deduplicated_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_only_duplicate_texts_become_candidates():
    docs_df = make_documents_df(
        [
            *((seed, generate_text(seed, 20)) for seed in range(300)),
            (300, generate_text(7, 20)),
        ]
    )
    digests = exact_dedup._compute_digests(docs_df, "doc_id", "text")
    exchange = Exchange.of(digests, false_suspects=1e-6)
    assert rows(exchange.suspects(digests), "doc_id") == [(7,), (300,)]
    is_candidate = exchange.is_suspect(exact_dedup._digest(col("text")))
    for rescanned_df in (docs_df, docs_df.repartition(7), docs_df.coalesce(1)):
        assert rows(rescanned_df.where(is_candidate), "doc_id") == [(7,), (300,)]


def test_non_candidate_texts_are_not_shuffled(spark, work, either_join):
    make_documents_df(DOCS).write.parquet(f"{work}/docs")
    docs_df = spark.read.parquet(f"{work}/docs")
    digests = exact_dedup._compute_digests(docs_df, "doc_id", "text")
    exchange = Exchange.of(digests, false_suspects=1e-6)
    splits = exact_dedup._split_duplicate_candidates(docs_df, exchange, "text")
    assert sum(df.count() for df in splits) == len(DOCS)
    for df in splits:
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin",
            df._jdf.queryExecution().executedPlan().toString(),
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**60) | st.integers(0, 9)))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_bits_per_fingerprint_are_close_to_delta_bit_width():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7
