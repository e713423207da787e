"""Text preprocessing for the sentiment models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tickmood.functions.labels import one_hot
from tickmood.models.word_vectors import WordVectorModel
from tickmood.operators.dictionary import Dictionary
from tickmood.operators.news import articles_with_description
from tickmood.operators.series import TRAIN, filter_split
from tickmood.operators.text import (
    clean_text,
    fit_vocabulary,
    build_word_index,
    split_corpus,
    term_counts,
    tokenize,
)
from tickmood.plans.scoring import clean_articles, encode_articles, label_sequences
from tickmood.plans.sentiment_training import clean_corpus
from tickmood.queries.defaults import POSITION_WEIGHTS
from tickmood.sources.tables import load_table
from tickmood.workspace import checkpoint_dataframe, new_scratch_path


def _materialize(df: DataFrame, name: str) -> DataFrame:
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _load_lexicon(spark: SparkSession, data_dir: str) -> Dictionary:
    return Dictionary(load_table(spark, data_dir, "lexicon"))


def _load_cleaned_split(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = split_corpus(load_table(spark, data_dir, "labelled_news"))
    return clean_text(corpus, "text", "line_id", _load_lexicon(spark, data_dir)).select(
        "line_id", "split", "clean_text"
    )


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description into words and punctuation, preserving case."""
    articles = articles_with_description(
        load_table(spark, data_dir, "article_messages")
    )
    return tokenize(articles, "description").select(
        "msg_id", "tokens", size("tokens").alias("n_tokens")
    )


def clean_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each labelled text, removing stop words and punctuation."""
    cleaned_corpus = clean_corpus(
        load_table(spark, data_dir, "labelled_news"), _load_lexicon(spark, data_dir)
    )
    return cleaned_corpus.select("line_id", "clean_text", "n_tokens")


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each description, removing stop words but keeping punctuation."""
    return clean_articles(
        load_table(spark, data_dir, "article_messages"),
        load_table(spark, data_dir, "lexicon"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the labels of valid rows and assign the rows to a deterministic 80/20 train/test split."""
    corpus = split_corpus(load_table(spark, data_dir, "labelled_news"))
    return corpus.select("line_id", "label", one_hot("label").alias("one_hot"), "split")


def fit_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary of the 4,000 most frequent unigrams and bigrams in the training split."""
    train_corpus = checkpoint_dataframe(
        filter_split(_load_cleaned_split(spark, data_dir), TRAIN).select("clean_text")
    )
    return _materialize(fit_vocabulary(train_corpus), "vocabulary")


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse term counts for training and test documents using the training vocabulary."""
    cleaned_corpus = checkpoint_dataframe(_load_cleaned_split(spark, data_dir))
    vocabulary = checkpoint_dataframe(
        fit_vocabulary(filter_split(cleaned_corpus, TRAIN))
    )
    counts = term_counts(cleaned_corpus, ["line_id", "split"], vocabulary)
    return counts.select("line_id", "term_index", "term", "split", "n")


def fit_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a frequency-ranked word index over the whole cleaned corpus."""
    return _materialize(
        build_word_index(clean_training_text(spark, data_dir)), "word-index"
    )


def padded_word_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each description as word IDs and also write them padded to the sequence model's input length."""
    messages = load_table(spark, data_dir, "article_messages")
    lexicon = load_table(spark, data_dir, "lexicon")
    return encode_articles(
        messages,
        lexicon,
        fit_word_index(spark, data_dir),
        new_scratch_path(spark, "sequences"),
    )


def label_word_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each description's padded word IDs with a saved sequence model built from the lexicon weights."""
    work_dir = new_scratch_path(spark, "sequence-labels")
    lexicon = load_table(spark, data_dir, "lexicon")
    WordVectorModel.of_lexicon(
        fit_word_index(spark, data_dir), lexicon, POSITION_WEIGHTS
    ).save(spark, f"{work_dir}/model")
    model = WordVectorModel.load(spark, f"{work_dir}/model")
    return label_sequences(
        load_table(spark, data_dir, "article_messages"), lexicon, model, work_dir
    )
