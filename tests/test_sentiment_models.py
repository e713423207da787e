"""Tests for sentiment model selection and the sequence model, using small synthetic corpora."""

import json
import random
from pathlib import Path

import numpy as np
import pytest

from tests.awkward import LEXICON
from tests.building import make_df
from tests.comparing import records, rows
from tickmood import schemas
from tickmood.commands import inputs, training
from tickmood.functions.labels import LABELS, seeded_uniform
from tickmood.models.word_vectors import WordVectorModel

# The label depends on the interaction of two non-adjacent words, which a linear model cannot learn.
SENTIMENT_EXAMPLES = {
    "sales today really rose": "positive",
    "costs today really fell": "positive",
    "sales today really fell": "negative",
    "costs today really rose": "negative",
    "board meets": "neutral",
}


@pytest.fixture(scope="module")
def corpus():
    texts = random.Random(0).choices(list(SENTIMENT_EXAMPLES), k=300)
    return make_df(
        schemas.LABELLED_NEWS_SCHEMA,
        *(
            (line_id, SENTIMENT_EXAMPLES[text], text)
            for line_id, text in enumerate(texts)
        ),
    )


def test_network_is_selected_and_served_when_it_beats_baseline_on_validation(
    spark, work, corpus, data_dirs
):
    corpus.write.parquet(f"{work}/corpus.parquet")
    lexicon_path = f"{data_dirs['awkward']}/lexicon.parquet"
    output_dir = f"{work}/selected"
    summary = training.select_sentiment(
        spark, f"{work}/corpus.parquet", lexicon_path, output_dir, [32]
    )
    assert "network, test: macro F1 1.0" in summary and summary.endswith(
        "serving network"
    )
    trials = json.loads(Path(output_dir, "selection.json").read_text())["trials"]
    losses = trials["network"]["test"]["losses"]
    assert (
        len(losses) > 5
        and losses == sorted(losses, reverse=True)
        and losses[-1] < losses[0] / 100
    )
    assert trials["baseline"]["validation"]["classes"][0]["macro_f1"] < 0.9
    assert {
        path.parent.name for path in Path(output_dir).glob("models/*/vocabulary")
    } == {"network", "baseline"}
    texts_df = make_df("id int, text string", *enumerate(SENTIMENT_EXAMPLES))
    predictions_df = inputs.resolve_sentiment_model(spark, output_dir).label(
        texts_df, "text", "id"
    )
    assert dict(rows(predictions_df, "text", "raw_sentiment")) == {
        text: label.title() for text, label in SENTIMENT_EXAMPLES.items()
    }


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    vectors_df = make_df(
        schemas.WORD_VECTORS_SCHEMA,
        *((word_id, rng.normal(size=4).tolist()) for word_id in (0, 1, 2, 3)),
    )
    layers = [
        (rng.normal(size=shape).tolist(), rng.normal(size=shape[0]).tolist())
        for shape in [(5, 4), (3, 5)]
    ]
    word_index_df = make_df(
        "word string, word_id int", ("gain", 1), ("fall", 2), ("flat", 3), ("huge", 4)
    )
    return WordVectorModel(
        word_index_df,
        vectors_df,
        width=4,
        place_weights=[1, 5],
        layers=layers,
        length=5,
    )


def reference_scores(model, sequence):
    vectors = dict(rows(model.vectors))
    weights = np.array(
        [
            model.place_weights[position % 2] * (word_id > 0)
            for position, word_id in enumerate(sequence, 1)
        ]
    )
    pooled = (
        weights
        @ np.array([vectors.get(word_id, [0] * 4) for word_id in sequence])
        / max(weights.sum(), 1)
    )
    (hidden_weights, hidden_bias), (output_weights, output_bias) = model.layers
    exp_logits = np.exp(
        output_weights @ np.maximum(hidden_weights @ pooled + hidden_bias, 0)
        + output_bias
    )
    return exp_logits / exp_logits.sum()


def test_sequence_scores_match_numpy_reference(model, either_join):
    sequences = [
        [0] * 5,
        [0, 0, 0, 1, 2],
        [0, 0, 0, 2, 1],
        [3, 3, 4, 1, 2],
        [0, 0, 0, 0, 4],
    ]
    scored_rows = records(
        model.score(
            make_df(schemas.SEQUENCES_SCHEMA, *enumerate(sequences)), "msg_id"
        ).orderBy("msg_id")
    )
    for row, sequence in zip(scored_rows, sequences, strict=True):
        expected = reference_scores(model, sequence)
        assert row["scores"] == pytest.approx(expected)
        assert (row["n_words"], row["raw_sentiment"]) == (
            np.count_nonzero(sequence),
            LABELS[expected.argmax()],
        )


def test_scoring_avoids_python_udfs_and_rejects_invalid_shapes(model, capsys):
    scored_df = model.score(make_df(schemas.SEQUENCES_SCHEMA, (1, [1, 2])), "msg_id")
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out
    with pytest.raises(Exception, match="sequences of 5 ids"):
        scored_df.collect()
    with pytest.raises(ValueError, match="ends in 5 values"):
        WordVectorModel(model.word_index, model.vectors, 4, layers=model.layers[:1])


def test_saved_model_labels_articles_with_default_or_custom_word_index(
    spark, work, model, data_dirs
):
    model.save(spark, f"{work}/model")
    make_df("word string, word_id int", ("gain", 2)).write.parquet(
        f"{work}/other-index"
    )
    make_df(
        schemas.ARTICLES_SCHEMA,
        {"msg_id": 1, "description": "Flat " * 9 + "the gains?"},
    ).write.parquet(f"{work}/a.parquet")

    def label_article(model_dir, **kwargs):
        lexicon_path = f"{data_dirs['awkward']}/lexicon.parquet"
        return training.label_sequences(
            spark, f"{work}/a.parquet", lexicon_path, model_dir, f"{work}/out", **kwargs
        ).first()

    assert label_article(f"{work}/model").scores == pytest.approx(
        reference_scores(model, [3, 3, 3, 3, 1])
    )
    custom_index_row = label_article(f"{work}/model", word_index=f"{work}/other-index")
    assert custom_index_row.scores == pytest.approx(
        reference_scores(model, [0, 0, 0, 0, 2])
    )
    with pytest.raises(FileNotFoundError, match="no settings"):
        label_article(f"{work}/nowhere")
    with pytest.raises(FileNotFoundError, match="no word index"):
        label_article(f"{work}/model", word_index=f"{work}/nowhere")
