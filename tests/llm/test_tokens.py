"""Tests for encoding, sequence packing and the ORC token store, using the tokenizer as the reference."""

import itertools
import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from tests.building import make_df
from tests.comparing import records, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickmood.llm.arrays import Ragged
from tickmood.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    place_pieces,
    write_sequences,
)
from tickmood.llm.packing_plan import (
    find_exact_fit_combinations,
    pack_greedily,
    plan_packing,
    plan_with_cuts,
    solve_repeats,
)
from tickmood.llm.token_store import OrcLayout, read_token_store, write_token_store
from tickmood.llm.tokens import DocumentEncoder, CachedWordEncoder, tokenizer_file

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZ7.é漢😀Σ   \n\n\t\r\x00\x1c \u0085 　́",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
FRAGMENTS += [" the", " Straße", " ÉÿÞ", " µ×", ",", "."]


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "prefix_space"), [(BYTE_BPE, False), (WORD_BPE, False), (BYTE_BPE, True)]
)
def test_document_encoder_matches_reference_tokenizer(name, prefix_space):
    definition = json.loads(Path(tokenizer_file(name)).read_text("utf-8"))
    if prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encoder = DocumentEncoder(json.dumps(definition), 9)

    @settings(deadline=None, database=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [9] for text in texts
        ]
        assert encoder.encode(pa.array(texts)).as_lists().to_pylist() == expected

    assert_matches_reference()


def test_word_cache_encodes_cached_words_once_and_stays_correct_when_full():
    cache_misses = []
    encoder = CachedWordEncoder(
        lambda words: cache_misses.extend(words)
        or [list(word.encode()) for word in words],
        capacity=4,
    )
    for text in ["a b b b", "a b c", "a d e f g", "a b g"]:
        assert (
            bytes(encoder.encode(Ragged.of_bytes(pa.array([text])))[0].tolist())
            == text.encode()
        )
    assert cache_misses == ["a", " b", " c", " d", " e", " f", " g", " g"]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**12), min_size=1, max_size=40))
def test_packing_plan_uses_each_piece_once_without_exceeding_window(counts):
    used = Counter()
    for recipe in plan_packing(np.array([0, *counts])):
        assert recipe.repeats > 0 and 0 < sum(
            length * n for length, n in recipe.copies.items()
        ) <= len(counts)
        used.update({length: n * recipe.repeats for length, n in recipe.copies.items()})
    assert [used[length] for length in range(1, len(counts) + 1)] == counts


@pytest.mark.parametrize("slope", [-3, 0, 3])
def test_repeat_counts_satisfy_least_squares_optimality_conditions(slope):
    histogram = np.r_[
        0, np.random.default_rng(0).poisson(50 * np.exp(slope * np.arange(96) / 96))
    ]
    combinations = find_exact_fit_combinations(histogram)
    length_counts = np.array(
        [np.bincount(combination, minlength=97)[1:-1] for combination in combinations]
    )
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = length_counts @ (histogram[1:-1] - repeats @ length_counts)
    assert (combinations.sum(axis=1) == 96).all() and 0 < np.count_nonzero(repeats) < 96
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


def test_least_squares_packing_uses_fewer_sequences_than_greedy():
    histogram = np.bincount([51, 27, 26, 26, 23, 47] * 600, minlength=101)
    assert sum(recipe.repeats for recipe in plan_packing(histogram)) == 1200
    assert sum(recipe.repeats for recipe in pack_greedily(histogram)) > 1300


@pytest.mark.parametrize(
    "docs", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_documents_round_trip_through_packed_sequences(docs):
    placed_df = place_pieces(
        chunk_documents(
            make_documents_df(docs), tokenizer_file(BYTE_BPE), window=100, end_id=0
        ),
        window=100,
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(placed_df, window=100, pad_id=7))
    }
    sequence_lengths, actual = defaultdict(int), []
    for piece in sorted(records(placed_df), key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ][: piece["length"]]
        actual.append(
            (piece["doc_id"], piece["start"], piece["doc_tokens"], ids.tolist())
        )

    encoded = zip(docs, reference_token_ids(BYTE_BPE, [text for _, text in docs], 0))
    expected = [
        (row[0], start, len(ids), ids[start : start + 100])
        for row, ids in encoded
        for start in range(0, len(ids), 100)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sorted(sequence_lengths) == list(range(len(sequences))) and sum(
        sequence_lengths.values()
    ) >= 99 * len(sequences)
    for sequence_id, n_tokens in sequence_lengths.items():
        padding = np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            n_tokens:
        ].tolist()
        assert n_tokens <= 100 and padding == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**12), min_size=1, max_size=40))
def test_plan_with_cuts_respects_padding_limit_for_any_histogram(counts):
    window, (cuts, recipes) = len(counts), plan_with_cuts(
        np.array([0, *counts]), most_padding=0.01
    )
    unplaced = Counter()
    for length, count in enumerate(counts, 1):
        assert sum(cuts.get(length, [length])) == length
        for part in cuts.get(length, [length]):
            unplaced[part] += count
    for recipe in recipes:
        unplaced.subtract(
            {length: n * recipe.repeats for length, n in recipe.copies.items()}
        )
    capacity = window * sum(recipe.repeats for recipe in recipes)
    assert not any(unplaced.values()) and min(unplaced) > 0
    assert capacity - sum(
        length * count for length, count in enumerate(counts, 1)
    ) <= max(capacity / 100, window - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=7))
def test_packing_plan_is_within_one_sequence_of_optimal(lengths):
    def count_sequences(permutation):
        running_lengths = itertools.accumulate(
            permutation,
            lambda acc, length: acc + length if acc + length <= 12 else length,
        )
        return sum(
            total == length for total, length in zip(running_lengths, permutation)
        )

    optimal_count = min(map(count_sequences, itertools.permutations(lengths)))
    plan = plan_packing(np.bincount(np.array(lengths, int), minlength=13))
    assert optimal_count <= sum(recipe.repeats for recipe in plan) <= optimal_count + 1


def test_packing_encodes_input_once_and_splits_duplicates_to_fill_sequences(
    spark, work
):
    docs = [
        (0, None),
        (1, generate_text(1, 200)),
        *((doc_id, " the" * 59) for doc_id in range(2, 300)),
    ]
    n_read = spark.sparkContext.accumulator(0)
    texts_df = make_documents_df(docs).select("doc_id", "text")
    instrumented_df = texts_df.mapInArrow(
        lambda batches: (n_read.add(len(batch)) or batch for batch in batches),
        texts_df.schema,
    )
    pieces_df = pack_documents(
        instrumented_df, tokenizer_file(BYTE_BPE), window=100, end_id=0
    )
    pieces = records(pieces_df)
    write_sequences(pieces_df, f"{work}/sequences", window=100, pad_id=0)
    assert n_read.value == len(docs)
    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert [ids_by_doc[doc_id] for doc_id, _ in docs] == reference_token_ids(
        BYTE_BPE, [text for _, text in docs], 0
    )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(
        sequence_lengths.values()
    ) <= 100 and sequence_lengths.total() >= 99 * len(sequence_lengths)
    assert (
        dict(rows(spark.read.parquet(f"{work}/sequences"), "sequence_id", "n_tokens"))
        == sequence_lengths
    )


def test_place_pieces_preserves_extra_columns_and_rejects_oversized_pieces():
    pieces_df = with_conflicting_columns(
        make_df("doc_id bigint, start bigint, length bigint, offset int", (1, 0, 5, 99))
    )
    assert rows(
        place_pieces(pieces_df, 8), "piece", "a.b", "sequence_id", "offset"
    ) == [("piece", "a.b", 0, 0)]
    with pytest.raises(ValueError, match="does not fit"):
        place_pieces(pieces_df, 4)


@pytest.mark.parametrize(
    "docs", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_token_store_contains_all_ids_in_document_order(spark, work, docs, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    write_token_store(
        make_documents_df(docs), f"{work}/store", tokenizer_file(WORD_BPE), end_id=1
    )
    docs = sorted(docs, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = reference_token_ids(WORD_BPE, [text for _, text in docs], 1)
    expected = list(
        zip(
            itertools.accumulate(map(len, ids), initial=0),
            [row[0] for row in docs],
            map(len, ids),
            ids,
        )
    )
    assert (
        rows(
            read_token_store(spark, f"{work}/store"),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        == expected
    )
    orc_tables = [
        orc.read_table(path)
        for path in sorted(Path(work, "store/tokens").glob("*.orc"))
    ]
    assert [row for table in orc_tables for row in table["ids"].to_pylist()] == ids
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(docs), f"{work}/store", tokenizer_file(WORD_BPE), end_id=1
        )


@pytest.mark.parametrize("hot_id", [None, 7])
def test_skewed_doc_id_is_distributed_across_files_in_order(
    spark, work, hot_id, many_partitions
):
    texts = [generate_text(seed, 40) for seed in range(240)] + [
        f"{generate_text(0, 40)} {suffix}" for suffix in "cba"
    ]
    write_token_store(
        make_documents_df((hot_id, text) for text in texts),
        f"{work}/store",
        tokenizer_file(WORD_BPE),
        end_id=1,
    )
    assert max(rows(spark.read.orc(f"{work}/store/parts"), "n_docs"))[0] < 30
    stored_rows = rows(read_token_store(spark, f"{work}/store"), "start", "ids")
    assert [ids for _, ids in stored_rows] == reference_token_ids(
        WORD_BPE, sorted(texts), 1
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, work, configure
):
    def count_scanned_rows(doc_id):
        query = spark.read.orc(f"{work}/store/tokens").where(col("doc_id") == doc_id)
        query.collect()
        scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "100k",
        }
    )
    docs_df = make_documents_df((2 * i, generate_text(i, 60)) for i in range(4000))
    layout = OrcLayout(
        stripe_bytes=64 << 10, bloom_false_positives=1e-4, compression="none"
    )
    write_token_store(docs_df, f"{work}/store", tokenizer_file(WORD_BPE), 1, layout)
    (orc_file,) = map(orc.ORCFile, Path(work, "store/tokens").glob("*.orc"))
    assert orc_file.nstripes > 3 and orc_file.row_index_stride == 1000
    assert (
        read_token_store(spark, f"{work}/store")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )
    assert 0 < count_scanned_rows(4000) <= 1000
    assert count_scanned_rows(4001) == 0
