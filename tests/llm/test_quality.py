"""Tests for the quality classifier: held-out accuracy, and k-NN voting against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickmood.llm.quality import (
    KnnClassifier,
    fit_quality_classifier,
    quality_score,
    term_weights,
)

# Transformations that produce synthetic low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "?! "),
    lambda text: text.replace(" ", " >> "),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(30)),
]


def make_labelled_docs(seeds):
    texts = {seed: generate_text(seed, 40 + seed % 90) for seed in seeds}
    return [
        (
            (seed, TEXT_CORRUPTIONS[seed % 3](text), 0)
            if seed % 4 == 0
            else (seed, text, 1)
        )
        for seed, text in texts.items()
    ]


def labels(*label_rows):
    return with_conflicting_columns(make_df("doc_id bigint, quality int", *label_rows))


def test_model_fit_on_bounded_sample_classifies_held_out_texts(spark):
    training = make_labelled_docs(range(1000, 1600))
    held_out = make_labelled_docs(range(2000, 2200))
    training_df = make_documents_df(
        [row[:2] for row in training] + make_edge_case_documents()
    )
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (900, 0),
        (900, 1),
        (555_555, 0),
    ]
    model = fit_quality_classifier(
        training_df,
        labels(*((doc_id, label) for doc_id, _, label in training), *edge_case_labels),
        sample_size=400,
    )
    assert len(model.labels) == 400

    eval_docs = [row[:2] for row in held_out] + make_edge_case_documents()
    scored_rows = rows(
        make_documents_df(eval_docs).select(
            "doc_id", quality_score(spark, model).alias("score")
        )
    )
    assert len(scored_rows) == len(eval_docs) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert (
        np.mean([(scores[doc_id] >= 0.3) == label for doc_id, _, label in held_out])
        >= 0.98
    )
    assert [scores[blank_doc_id] for blank_doc_id in range(4)] == [0] * 4


def test_scores_are_zero_without_training_labels(spark):
    score = quality_score(
        spark, fit_quality_classifier(make_documents_df([]), labels())
    )
    assert rows(make_documents_df([(1, "some text")]).select(score)) == [(0,)]
    assert rows(make_documents_df([]).select(score)) == []


def test_blockwise_knn_scores_match_brute_force():
    texts = pa.array([generate_text(seed, 30) for seed in range(500)])
    random_labels = np.random.default_rng(0).integers(0, 2, 200)
    model = KnnClassifier.fit(
        term_weights(texts[:200]), random_labels, dimensions=16, neighbours=5
    )
    expected = []
    for vector in term_weights(texts[200:]) @ model.projection:
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:5]
        expected.append(
            np.average(
                random_labels[nearest], weights=similarities[nearest] ** model.sharpness
            )
        )
    assert model.score(texts[200:]) == pytest.approx(expected, abs=1e-8)


def test_score_includes_all_neighbours_tied_at_rank_k():
    model = KnnClassifier.fit(
        term_weights(pa.array(["same text"] * 4)),
        np.array([0, 1, 1, 1]),
        8,
        neighbours=1,
    )
    assert model.score(pa.array(["same text"])) == [0.75]
