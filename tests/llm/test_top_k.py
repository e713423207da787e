"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import with_conflicting_columns
from tickmood.llm.top_k import quantize, top_k_search


def make_quantized_df(embeddings):
    return quantize(
        with_conflicting_columns(
            make_df("vec_id bigint, embedding array<double>", *embeddings)
        )
    )


def brute_force_top_k(vectors, k):
    results = []
    for query_id, query in (row for row in vectors if row[0] % 10 == 0):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_quantize_drops_invalid_vectors_and_deduplicates_ids():
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    input_rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (7, [-0.0001, 0.5]),
        (7, [-0.0001, 0.5]),
        (7, [-1.0]),
        (8, []),
    ]
    assert rows(make_quantized_df(input_rows)) == [(7, [-1, 512]), (8, [])]


@pytest.mark.parametrize("slices", [2, 3])
def test_top_k_matches_brute_force(slices, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50 * slices})
    rng = np.random.default_rng(slices)
    gaussian = rng.normal(size=(250, 12))
    tied = rng.integers(-1, 2, (100, 12)).astype(float)
    embeddings = np.vstack([gaussian, tied, np.tile(gaussian[0], (150, 1))])
    embeddings[:, 0] = abs(embeddings[:, 0]) + 1
    # Edge-case queries: all scores tie, all scores are negative, or scores exceed a double's 53-bit precision.
    edge_cases = [
        (1000, [0.0] * 12),
        (1010, [-1.0]),
        (1020, []),
        (1030, [700_000.001] * 3),
        (1031, [700_000.003] * 3),
    ]
    vectors_df = make_quantized_df(
        [*enumerate(rng.permutation(embeddings).tolist()), *edge_cases]
    )
    result_df = top_k_search(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        5,
        slices,
        query_block=30,
        row_block=128,
    )
    assert rows(result_df) == brute_force_top_k(rows(vectors_df), 5)


@pytest.mark.parametrize("count", [0, 4])
def test_returns_all_other_vectors_when_fewer_than_k(count):
    vectors_df = make_quantized_df(
        [(vec_id, [1.0, -vec_id]) for vec_id in range(count)]
    )
    assert rows(
        top_k_search(vectors_df.where("vec_id = 0"), vectors_df, 10)
    ) == brute_force_top_k(rows(vectors_df), 10)


def test_large_magnitude_vectors_are_supported_unless_scores_overflow():
    vectors_df = make_quantized_df(
        [
            (0, [1.0, 0.0]),
            (1, [3e6, 0.0]),
            (2, [2.0, 0.0]),
            (3, [0.5, 1e15]),
            (4, [-1.0, 0.0]),
        ]
    )
    actual = rows(top_k_search(vectors_df.where("vec_id = 0"), vectors_df, 3))
    assert actual == brute_force_top_k(rows(vectors_df), 3) and [
        vec_id for _, _, vec_id, _ in actual
    ] == [1, 2, 3]
    with pytest.raises(Exception, match="OverflowError"):
        top_k_search(
            vectors_df.where("vec_id = 3"), make_quantized_df([(5, [0.0, 1e15])]), 3
        )
    with pytest.raises(Exception, match="too large in vector 6"):
        rows(make_quantized_df([(6, [1e30])]))
