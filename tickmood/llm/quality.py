"""Document quality scoring with k-nearest neighbours (kNN) in a latent semantic analysis (LSA) space.

The features are hashed words, word shapes, word repetition and text length. Their weighted counts are projected
onto the top singular vectors of the labelled sample. The projected training vectors are broadcast, and each task
computes exact cosine similarities against all of them, one block of documents at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tickmood.llm.arrays import Ragged, slices
from tickmood.llm.frames import WorkerCache, select_id_and_text
from tickmood.llm.words import WordSpans, mix64

_WORD_TERMS = 256
_SHAPE_TERMS = 512
_REPEAT_DISTANCES = 4
_LENGTH_TERMS = 12
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_DISTANCES + _LENGTH_TERMS
_DOCUMENTS_PER_BLOCK = 128
_TIE_EPSILON = 1e-9


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted kNN classifier holding the LSA projection, unit-length training vectors and their labels.

    Each neighbour is weighted by its cosine similarity raised to ``sharpness``, so that for rare types of text a
    few close neighbours are not outweighed by many distant ones.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float = 16

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> KnnClassifier:
        """Fit the classifier by applying LSA to labelled feature rows from :func:`term_weights`."""
        idf = np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0))) + 1
        tfidf = _normalize_rows(features * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = (
            idf[:, None] * eigenvectors[:, eigenvalues > _TIE_EPSILON][:, -dimensions:]
        )
        return cls(
            projection,
            _normalize_rows(features @ projection),
            labels.astype(float),
            min(neighbours, len(labels)),
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted mean label of each text's k nearest neighbours, including ties at rank k."""
        scores = np.zeros(len(texts))
        for start in range(
            0, len(texts) if self.neighbours else 0, _DOCUMENTS_PER_BLOCK
        ):
            block = slice(start, start + _DOCUMENTS_PER_BLOCK)
            cosines = (
                _normalize_rows(term_weights(texts[block]) @ self.projection)
                @ self.vectors.T
            )
            cutoff = np.partition(cosines, -self.neighbours, axis=1)[
                :, [-self.neighbours]
            ]
            row, neighbour = np.divmod(
                np.flatnonzero(
                    cosines >= np.maximum(cutoff - _TIE_EPSILON, _TIE_EPSILON)
                ),
                len(self.labels),
            )
            weights = (
                cosines[row, neighbour] / cosines.max(axis=1)[row]
            ) ** self.sharpness
            weighted_sum, total_weight = (
                np.bincount(row, x, len(cosines))
                for x in (weights * self.labels[neighbour], weights)
            )
            scores[block] = weighted_sum / np.maximum(total_weight, _TIE_EPSILON)
        return scores.round(9)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 8192,
    dimensions: int = 48,
    neighbours: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> KnnClassifier:
    """Fit a classifier on the full text of at most ``sample_size`` labelled documents, sampled by id hash.

    ``sample_size`` also limits how much data is collected and broadcast. Labels other than 0 and 1, or with no
    matching document, are ignored. Duplicate ids are aggregated to their mean label and lexicographically largest text.
    """
    texts_df = select_id_and_text(docs, id_col, text_col)
    sample_df = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy(col(id_col).cast("long").alias("doc_id"))
        .agg(avg(label_col).alias("label"))
        .join(texts_df, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    labelled_df = (
        texts_df.join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features = Ragged.of_lengths(
                term_weights(batch["text"]).ravel(), [_NUM_FEATURES] * len(batch)
            )
            yield batch.drop_columns("text").append_column(
                "terms", features.as_binary()
            )

    train_table = (
        labelled_df.mapInArrow(featurize, "doc_id long, label double, terms binary")
        .toArrow()
        .sort_by("doc_id")
    )
    features = Ragged.of_bytes(
        train_table["terms"].combine_chunks(), np.float32
    ).values.reshape(-1, _NUM_FEATURES)
    return KnnClassifier.fit(
        features, train_table["label"].to_numpy(), dimensions, neighbours
    )


def quality_score(
    spark: SparkSession, model: KnnClassifier, text_col: Column | str = "text"
) -> Column:
    """Return a column scoring each full text from 0 to 1. Scores depend only on the text and need no shuffle.

    Null or blank texts and texts with no similar training example score 0, as do all texts if the training set is
    empty. No other column is read or modified, duplicate rows get the same score, and empty input gives empty output.
    Each task needs about 15 times the size of its longest text in memory.
    """
    model_cache = WorkerCache(spark, KnnClassifier, *astuple(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model_cache.get().score(batch["text"])
            for batch in slices([pa.record_batch({"text": texts})], "text")
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(text_col)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, scaled as sqrt(term count / word count) so that no single term dominates."""
    words = WordSpans.of(Ragged.of_bytes(texts))
    hashes = words.hashes()
    row_ids = hashes.row_numbers()
    n_words = hashes.lengths

    def count_terms(
        rows: np.ndarray, terms: np.ndarray | int, n_buckets: int
    ) -> np.ndarray:
        return np.bincount(
            rows * n_buckets + terms, minlength=len(texts) * n_buckets
        ).reshape(-1, n_buckets)

    counts = [
        count_terms(
            row_ids, hashes.values.view(np.int64) & (_WORD_TERMS - 1), _WORD_TERMS
        ),
        count_terms(
            row_ids,
            mix64(_word_shapes(words)).view(np.int64) & (_SHAPE_TERMS - 1),
            _SHAPE_TERMS,
        ),
    ]
    for lag in range(1, _REPEAT_DISTANCES + 1):
        is_repeat = (hashes.values[lag:] == hashes.values[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
        counts.append(count_terms(row_ids[lag:][is_repeat], 0, 1))
    nonempty = np.flatnonzero(n_words)
    counts.append(
        count_terms(
            nonempty,
            np.minimum(np.log2(n_words[nonempty]).astype(int), _LENGTH_TERMS - 1),
            _LENGTH_TERMS,
        )
    )
    return np.sqrt(np.hstack(counts) / np.maximum(n_words, 1)[:, None]).astype(
        np.float32
    )


def _word_shapes(words: WordSpans) -> np.ndarray:
    """Encode a long-word flag and the classes of each word's first and last two bytes. Each symbol is its own class."""
    classes = np.arange(256, dtype=np.uint64)
    for charset in (string.ascii_uppercase, string.ascii_lowercase, string.digits):
        classes[list(charset.encode())] = ord(charset[0])
    classes[0x80:] = ord("a")
    last_idx = words.starts + words.lengths - 1
    first, second_last, last = (
        classes[words.data[idx]]
        for idx in (words.starts, np.maximum(last_idx - 1, words.starts), last_idx)
    )
    return first << 24 | second_last << 16 | last << 8 | (words.lengths > 5)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
