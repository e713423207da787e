"""Test the Jaccard similarity join against a brute-force reference, along with its helpers."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tickmood.llm import jaccard_join, shingle_order
from tickmood.llm.arrays import Ragged
from tickmood.llm.components import connected_components
from tickmood.llm.jaccard_join import jaccard_components, jaccard_links, count_overlap
from tickmood.llm.words import shingle_sets


def make_shingles(text, size):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def reference_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard(docs, size, percent):
    doc_shingles = [(doc_id, make_shingles(text, size)) for doc_id, text in docs]
    pairs = itertools.combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = (
        (i, j)
        for (i, x), (j, y) in pairs
        if (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    )
    component_ids = reference_components(edges)
    return sorted(
        (
            (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
            for doc_id, shingles in doc_shingles
        ),
        key=repr,
    )


def generate_near_duplicates():
    """Generate near duplicates above and below the thresholds, plus edit chains, truncations and a shared passage."""
    texts = []
    for seed in range(12):
        base = mutated = generate_text(100 + seed, [30, 80, 400][seed % 3])
        texts += [
            replace_words(base, variant % 12, seed * 100 + variant)
            for variant in range(16)
        ]
        texts += [
            mutated := replace_words(mutated, 1 + seed % 3, step) for step in range(6)
        ]
        texts += [base[: len(base) * tenths // 10] for tenths in (7, 8, 9)]
        texts += [
            f"{generate_text(7, 120)} {generate_text(200 + seed, 2 * seed)}",
            base.replace("e", "E").replace(" ", "\t "),
        ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (1, 50)])
def test_components_match_brute_force(size, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_LANE", 5)
    docs = generate_near_duplicates() + make_edge_case_documents()
    components_df = jaccard_components(
        make_documents_df(docs), size, percent / 100, bucket_bytes=40_000
    )
    assert sorted(rows(components_df), key=repr) == brute_force_jaccard(
        docs, size, percent
    )


def test_each_edge_between_distinct_shingle_sets_is_emitted_once(either_join):
    docs = generate_near_duplicates()
    canonical_ids = {}
    members = [
        (doc_id, canonical_ids.setdefault(frozenset(make_shingles(text, 5)), doc_id))
        for doc_id, text in docs
    ]
    pairs = itertools.combinations(canonical_ids.items(), 2)
    edges = [
        (i, j, len(x & y) / len(x | y))
        for (x, i), (y, j) in pairs
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    assert list(map(rows, jaccard_links(make_documents_df(docs)))) == [edges, members]


def test_similarity_threshold_is_inclusive():
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    docs = [
        (1, make_text("a", 17)),
        (2, make_text("a", 20)),
        (3, make_text("b", 84)),
        (4, make_text("b", 99)),
    ]
    assert rows(jaccard_components(make_documents_df(docs), 1, 0.85)) == [
        (1, 17, 1),
        (2, 20, 1),
        (3, 84, 3),
        (4, 99, 4),
    ]


def test_verification_count_is_linear_in_cluster_size(monkeypatch):
    def verify_spy(pairs, *args, verify=jaccard_join._verified):
        verified_pairs.extend(rows(pairs))
        return verify(pairs, *args)

    verified_pairs = []
    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    base = generate_text(1, 300)
    texts = [replace_words(base, 2, seed) for seed in range(500)] + [
        generate_text(2, 50)
    ] * 500
    components_df = jaccard_components(make_documents_df(enumerate(texts)))
    assert set(rows(components_df, "component_id")) == {(0,), (500,)}
    assert len(verified_pairs) == len(set(verified_pairs)) < 3 * 500


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, ""), (3, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_empty_texts(docs):
    assert rows(jaccard_components(make_documents_df(docs))) == [
        (doc_id, 0, doc_id) for doc_id, _ in docs
    ]


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_merges_components_across_tasks_and_batches(
    many_partitions, configure, links_per_task
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        }
    )
    path = random.Random(1).sample(range(1000), 40)
    edges = [
        *itertools.pairwise(path),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
    ]
    components_df = connected_components(
        make_df("a bigint, b bigint", *edges, (None, 1)).repartition(3), links_per_task
    )
    assert dict(rows(components_df)) == {
        node: root for node, root in reference_components(edges).items() if node != root
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÄä\x00 \n ", max_size=60), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, size):
    hashed = [
        set(row.tolist())
        for row in shingle_sets(
            Ragged.of_bytes(pa.array(["skipped", *texts])[1:]), size
        )
    ]
    unhashed = [make_shingles(text, size) for text in texts]
    assert [len(x & y) for x in hashed for y in hashed] == [
        len(x & y) for x in unhashed for y in unhashed
    ]


@pytest.mark.parametrize("size", [1, 70, 3000])
def test_suffix_filter_has_no_false_negatives(size):
    rng = np.random.default_rng(size)
    for n_extra in (0, size // 10, size):
        x, y = (
            np.sort(rng.choice(size + n_extra, size, replace=False)) for _ in range(2)
        )
        overlap = len(np.intersect1d(x, y))
        assert count_overlap(x, y, overlap) == overlap
    assert size == 1 or count_overlap(x, y, size) == 0 < overlap


def test_shingle_ranking_is_unchanged_when_counts_are_relayed(monkeypatch):
    docs_df = make_documents_df(
        (doc_id, replace_words(generate_text(doc_id % 20, 80), doc_id % 3, doc_id))
        for doc_id in range(100)
    )

    def compute_ranking():
        return rows(
            shingle_order.rank_shingles(
                docs_df.select("doc_id", "text"), 3, Fraction(1, 2), bucket_bytes=3000
            )
        )

    direct_ranking = compute_ranking()
    monkeypatch.setattr(shingle_order, "_MOST_RECEIVERS", 3)
    assert (
        compute_ranking() == direct_ranking
        and sum(shared is not None for *_, shared in direct_ranking) > 50
    )
