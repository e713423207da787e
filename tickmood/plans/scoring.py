"""Batch inference on bars and articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from tickmood import schemas
from tickmood.functions.labels import SentimentAdjustment
from tickmood.functions.words import pad_sequence
from tickmood.models.bundle import Bundle
from tickmood.models.recurrent import SequenceModel
from tickmood.models.registry import ServingModels
from tickmood.models.sentiment import TermClassifier, WordWeights
from tickmood.models.word_vectors import WordVectorModel
from tickmood.operators.decoding import valid_bars
from tickmood.operators.dictionary import Dictionary
from tickmood.operators.moves import adjust_labels
from tickmood.operators.news import articles_with_description
from tickmood.operators.series import fit_scalers
from tickmood.operators.text import SEQUENCE_LENGTH, clean_text, build_word_sequences
from tickmood.operators.windows import filter_full_windows, with_recent_prices
from tickmood.sources.journal import Journal
from tickmood.workspace import checkpoint_dataframe

SentimentModel = WordWeights | TermClassifier


def score_articles(
    articles: DataFrame,
    forecasts: DataFrame,
    model: SentimentModel,
    symbol: str,
    adjustment: SentimentAdjustment = SentimentAdjustment(),
    as_of: str | None = None,
) -> DataFrame:
    """Label each article's description, then adjust the label based on the move in ``symbol``'s forecast."""
    return adjust_labels(
        model.label(articles, "description", "msg_id"),
        forecasts,
        symbol,
        adjustment,
        as_of,
    )


def clean_articles(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Clean each message's description for sequence models, preserving punctuation."""
    articles = articles_with_description(messages.select("msg_id", "description"))
    cleaned = clean_text(
        articles, "description", "msg_id", Dictionary(lexicon), keep_punctuation=True
    )
    return cleaned.select("msg_id", "clean_text", "n_tokens", "n_unlisted")


def encode_articles(
    messages: DataFrame,
    lexicon: DataFrame,
    word_index: DataFrame,
    output: str,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write each article's left-padded ``sequence`` of word IDs, and return the unpadded IDs."""
    encoded = checkpoint_dataframe(
        build_word_sequences(
            clean_articles(messages, lexicon), "msg_id", word_index, sequence_length
        )
    )
    padded = encoded.select(
        "msg_id", pad_sequence("word_ids", sequence_length).alias("sequence")
    )
    Journal(messages.sparkSession, output).replace(padded)
    return encoded


def label_sequences(
    messages: DataFrame, lexicon: DataFrame, model: WordVectorModel, output: str
) -> DataFrame:
    """Encode articles with a sequence model's word index, then score the persisted sequences.

    Overwrites the ``sequences`` and ``labels`` tables under ``output`` and returns the labels.
    """
    sequences = Journal(
        messages.sparkSession, f"{output}/sequences", schemas.SEQUENCES_SCHEMA
    )
    labels = Journal(
        messages.sparkSession, f"{output}/labels", schemas.SEQUENCE_LABELS_SCHEMA
    )
    encode_articles(messages, lexicon, model.word_index, sequences.path, model.length)
    labels.replace(model.score(sequences.read(), "msg_id"))
    return labels.read()


def _write_unserved_symbols(
    bars: DataFrame, served_symbols: DataFrame, path: str
) -> None:
    bar_counts = bars.groupBy("symbol").agg(count("*").alias("n_bars"))
    Journal(bars.sparkSession, path).replace(
        bar_counts.join(served_symbols, "symbol", "left_anti")
    )


def build_network_bundle(network_path: str, history: DataFrame) -> Bundle:
    """Load a network from a file and bundle it with per-symbol min-max scalers fitted on price history."""
    closes = history.select("symbol", col("close_price").alias("price"))
    return Bundle(
        SequenceModel.from_file(history.sparkSession, network_path),
        checkpoint_dataframe(fit_scalers(closes)),
    )


def score_with_network(
    messages: DataFrame, history: DataFrame, network_path: str, unserved_path: str
) -> DataFrame:
    """Forecast from every full window of a bar topic with the model from :func:`build_network_bundle`.

    Symbols without a scaler get null forecasts and are written to ``unserved_path``.
    """
    bundle = build_network_bundle(network_path, history)
    bars = with_recent_prices(valid_bars(messages))
    _write_unserved_symbols(bars, bundle.scalers, unserved_path)
    return bundle.forecast(filter_full_windows(bars))


def score_with_promoted(
    messages: DataFrame, serving_models: ServingModels, unserved_path: str
) -> DataFrame:
    """Forecast from every full window of a bar topic with its symbol's promoted model.

    Symbols without a promoted model produce no rows and are written to ``unserved_path``.
    """
    bars = with_recent_prices(valid_bars(messages))
    served_symbols = serving_models.with_model(bars.select("symbol").distinct()).where(
        isnotnull("model")
    )
    _write_unserved_symbols(bars, served_symbols, unserved_path)
    scored = serving_models.forecast(filter_full_windows(bars)).where(
        isnotnull("model")
    )
    return scored.withColumn("prediction_time", serving_models.target("bar_time"))
