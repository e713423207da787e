"""Commands for model training, selection and inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickmood.commands import inputs
from tickmood.models.bundle import Bundle
from tickmood.models.linear import CANDIDATES
from tickmood.models.registry import Registry
from tickmood.models.sentiment import NETWORK_LAYERS, naive_bayes, perceptron
from tickmood.models.word_vectors import WordVectorModel
from tickmood.operators.news import articles_with_description
from tickmood.operators.series import archive_series, history_series
from tickmood.operators.windows import HORIZON
from tickmood.plans import (
    price_training,
    scoring,
    sentiment_selection,
    sentiment_training,
)
from tickmood.sources.text_files import read_run_log


def train_price(
    spark: SparkSession,
    history: str,
    registry: str,
    run_date: date,
    symbol: str | None = None,
    learner: str = "linear",
    run: str | None = None,
    train_only_scaler: bool = False,
) -> DataFrame:
    """Train, evaluate, save and log the initial forecasting model. Pass --symbol if the price files omit it.

    Learners: linear, curved, descent, forest, boosted, stacked and bidirectional.
    """
    series = history_series(inputs.load_price_history(spark, history, symbol))
    fit = inputs.chosen(learner, price_training.LEARNERS)
    return price_training.train(
        series, Registry(spark, registry), run_date, fit, run, train_only_scaler
    ).scores


def retrain(
    spark: SparkSession,
    archive: str,
    registry: str,
    run_date: date,
    learner: str = "curved",
    run: str | None = None,
) -> DataFrame:
    """Retrain on contiguous segments of the archive and promote each symbol's best run."""
    series = archive_series(inputs.load_archive(spark, archive))
    fit = inputs.chosen(learner, price_training.LEARNERS)
    return price_training.retrain(
        series, Registry(spark, registry), run_date, fit, run
    ).scores


def catch_up(
    spark: SparkSession,
    archive: str,
    registry: str,
    first: date,
    last: date,
    learner: str = "curved",
) -> DataFrame:
    """Backfill the monthly retraining runs between two dates, skipping completed runs."""
    series = archive_series(inputs.load_archive(spark, archive))
    fit = inputs.chosen(learner, price_training.LEARNERS)
    return price_training.catch_up(series, Registry(spark, registry), first, last, fit)


def import_log(
    spark: SparkSession, log: str, symbol: str, registry: str, load: str
) -> None:
    """Append a symbol's plain-text training log to the registry's run log. Idempotent per load name."""
    Registry(spark, registry).log_lines(read_run_log(spark, log, symbol), load)


def promote(spark: SparkSession, registry: str) -> DataFrame:
    """Promote the logged run with the lowest error for each symbol."""
    return price_training.promote_best(Registry(spark, registry))


def current_model(spark: SparkSession, registry: str, symbol: str) -> str:
    """Show the path of the model currently served for a symbol."""
    return Registry(spark, registry).current_model(symbol)


def deploy_weights(
    spark: SparkSession,
    registry: str,
    model: str = "decay",
    horizon: timedelta = HORIZON,
) -> None:
    """Deploy a built-in model (decay, last or trend) as the fallback for symbols without their own model."""
    Registry(spark, registry).deploy(
        model, Bundle(inputs.chosen(model, CANDIDATES), horizon=horizon)
    )


def deploy_network(
    spark: SparkSession,
    network: str,
    history: str,
    registry: str,
    run: str,
    symbol: str | None = None,
    horizon: timedelta = HORIZON,
) -> None:
    """Deploy an ONNX or saved neural network as the fallback for symbols without their own model.

    The scaler is fitted on the price history.
    """
    bundle = scoring.build_network_bundle(
        network, inputs.load_price_history(spark, history, symbol)
    )
    Registry(spark, registry).deploy(run, replace(bundle, horizon=horizon))


def score_bars(
    spark: SparkSession, topic: str, registry: str, unserved: str
) -> DataFrame:
    """Generate forecasts for all bars in a topic with the promoted models, recording symbols that have no model."""
    serving_models = Registry(spark, registry).serving()
    return scoring.score_with_promoted(
        inputs.load_messages(spark, topic), serving_models, unserved
    )


def train_sentiment(
    spark: SparkSession,
    corpus: str,
    lexicon: str,
    output: str,
    hidden: Sequence[int] = (),
    max_passes: int = 100,
) -> str:
    """Train and save the sentiment model.

    Uses naive Bayes by default, or a multilayer perceptron if --hidden specifies layer sizes, e.g. 512 256.
    """
    classifier = perceptron(hidden, max_passes) if hidden else naive_bayes()
    corpus_df = inputs.load_corpus(spark, corpus)
    lexicon_df = inputs.load_lexicon(spark, lexicon)
    run = sentiment_training.train_sentiment(corpus_df, lexicon_df, output, classifier)
    return f"accuracy {run.accuracy}, macro F1 {run.macro_f1}"


def select_sentiment(
    spark: SparkSession,
    corpus: str,
    lexicon: str,
    output: str,
    hidden: Sequence[int] = NETWORK_LAYERS,
    max_passes: int = 100,
    smoothing: float = 1.0,
    parallelism: int = 2,
) -> str:
    """Train and save a sentiment network and a naive Bayes baseline, selecting one to serve by validation score."""
    candidates = {
        "network": perceptron(hidden, max_passes),
        "baseline": naive_bayes(smoothing),
    }
    corpus_df = inputs.load_corpus(spark, corpus)
    lexicon_df = inputs.load_lexicon(spark, lexicon)
    selection = sentiment_selection.select_sentiment(
        corpus_df, lexicon_df, output, candidates, parallelism
    )
    lines = (
        f"{trial.name}, {trial.split}: macro F1 {trial.measure('macro_f1')}"
        for trial in selection.trials
    )
    return "\n".join([*lines, f"serving {selection.chosen}"])


def label_sequences(
    spark: SparkSession,
    articles: str,
    lexicon: str,
    model: str,
    output: str,
    word_index: str | None = None,
) -> DataFrame:
    """Label articles in a topic by running a pretrained sequence model on padded token IDs.

    Pass --word-index if the word index is stored separately from the model.
    """
    sequence_model = WordVectorModel.load(spark, model, word_index)
    articles_df = inputs.load_articles(spark, articles)
    lexicon_df = inputs.load_lexicon(spark, lexicon)
    return scoring.label_sequences(articles_df, lexicon_df, sequence_model, output)


def label_articles(
    spark: SparkSession, articles: str, sentiment_model: str
) -> DataFrame:
    """Label the article descriptions in a topic without applying the price-based adjustment."""
    model = inputs.resolve_sentiment_model(spark, sentiment_model)
    return model.label(
        articles_with_description(inputs.load_articles(spark, articles)),
        "description",
        "msg_id",
    )
