"""Clean text and convert it to model features.

Each document remains a single row, keyed by ``id_col``, and its other columns are passed through.
Only corpus-wide term counts require a shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    unwrap_udt,
    when,
)

from tickmood.functions.columns import last_items
from tickmood.functions.labels import encode_label, seeded_uniform
from tickmood.functions.words import (
    tokenize_for_counts,
    tokenize_for_index,
    tokens,
    unigrams_and_bigrams,
)
from tickmood.operators.decoding import OK, accepted
from tickmood.operators.dictionary import Dictionary, LookupStep
from tickmood.operators.lookup import lookup
from tickmood.operators.ordering import number_rows, top_rows
from tickmood.operators.series import TEST, TRAIN

VOCABULARY_SIZE = 4000
MAX_DOCUMENT_SHARE = 0.9
WORD_ID_LIMIT = 10_000
SEQUENCE_LENGTH = 4000
TEST_SHARE = 0.2
# Test and validation combined: 20% of the non-test rows are used for validation.
HELD_OUT_SHARE = 0.36
VALIDATION = "validation"

# Stop word removal is case-insensitive, but lemmatization requires an exact lexicon match.
REMOVE_STOP_WORDS = LookupStep("drop", "is_stop", any_case=True)
LEMMATIZE = LookupStep("replace", "lemma")


def check_corpus(corpus: DataFrame) -> DataFrame:
    """Add the encoded class ``label`` and a validation ``status``: ``ok``, ``bad_label`` or ``no_text``."""
    status = (
        when(isnull("label"), "bad_label").when(isnull("text"), "no_text").otherwise(OK)
    )
    return corpus.withColumn("label", encode_label("sentiment")).withColumn(
        "status", status
    )


def with_holdout(
    corpus: DataFrame, test_share: float = TEST_SHARE, seed: int = 0
) -> DataFrame:
    """Assign a deterministic train/test ``split`` based only on ``line_id`` and the seed."""
    return corpus.withColumn(
        "split",
        when(seeded_uniform("line_id", seed) < test_share, TEST).otherwise(TRAIN),
    )


def with_validation(
    corpus: DataFrame, held_out_share: float = HELD_OUT_SHARE, seed: int = 0
) -> DataFrame:
    """Reassign training rows to ``validation`` so that validation and test total about ``held_out_share``."""
    is_validation = (col("split") == TRAIN) & (
        seeded_uniform("line_id", seed) < held_out_share
    )
    return corpus.withColumn(
        "split", when(is_validation, VALIDATION).otherwise(col("split"))
    )


def split_corpus(
    corpus: DataFrame, test_share: float = TEST_SHARE, seed: int = 0
) -> DataFrame:
    """Return the valid corpus rows with their ``label`` and train/test ``split``."""
    return with_holdout(accepted(check_corpus(corpus)), test_share, seed)


def tokenize(
    documents: DataFrame, text_col: str, keep_punctuation: bool = True
) -> DataFrame:
    """Tokenize ``text_col`` into a ``tokens`` column."""
    return documents.withColumn("tokens", tokens(text_col, keep_punctuation))


def clean_text(
    documents: DataFrame,
    text_col: str,
    id_col: str,
    lexicon: Dictionary,
    keep_punctuation: bool = False,
) -> DataFrame:
    """Remove stop words and lemmatize, adding ``clean_text``, ``n_tokens`` and ``n_unlisted``."""
    lemmas = lexicon.rewrite(
        tokenize(documents, text_col, keep_punctuation),
        id_col,
        REMOVE_STOP_WORDS,
        LEMMATIZE,
    )
    return lemmas.withColumns(
        {"clean_text": array_join("tokens", " "), "n_tokens": F.size("tokens")}
    ).drop("tokens")


def with_terms(cleaned: DataFrame) -> DataFrame:
    """Add ``terms``, the lowercase unigrams and bigrams of each cleaned document."""
    tokenized = cleaned.withColumn("terms", tokenize_for_counts("clean_text"))
    return tokenized.withColumn("terms", unigrams_and_bigrams("terms"))


def term_rows(cleaned: DataFrame) -> DataFrame:
    """Explode documents into one row per ``term`` occurrence."""
    # A plain explode would add a filter on the array's size, which computes the terms a second time.
    occurrences = with_terms(cleaned).select(explode_outer("terms").alias("term"))
    return occurrences.where(isnotnull("term"))


def fit_vocabulary(
    cleaned: DataFrame,
    size: int = VOCABULARY_SIZE,
    max_doc_share: float = MAX_DOCUMENT_SHARE,
) -> DataFrame:
    """Select the ``size`` most frequent terms with a relative document frequency of at most ``max_doc_share``.

    Code point order is used both to break ties and to assign ``term_index`` to the selected terms.
    """
    # Append each document's distinct terms to its terms, so one aggregation gives term and document frequency.
    doc_terms = with_terms(cleaned).select(F.size("terms").alias("n_terms"), "terms")
    exploded = doc_terms.select(
        "n_terms", posexplode(concat("terms", array_distinct("terms")))
    )
    is_occurrence = col("pos") < col("n_terms")
    counts = exploded.groupBy(col("col").alias("term")).agg(
        count_if(is_occurrence).alias("term_count"),
        count_if(~is_occurrence).alias("doc_count"),
    )
    threshold = Fraction(max_doc_share).limit_denominator(10_000)
    n_documents = cleaned.select(count("*")).scalar()
    candidates = counts.where(
        col("doc_count") * threshold.denominator <= n_documents * threshold.numerator
    )
    vocabulary = number_rows(
        candidates.orderBy(desc("term_count"), "term").limit(size),
        ["term"],
        "term_index",
        0,
    )
    return vocabulary.select("term", "term_index", "term_count", "doc_count")


def term_counter(vocabulary: DataFrame) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel`` that converts ``terms`` to sparse count vectors in ``features``."""
    # The vocabulary is bounded, so it is safe to collect. If empty, fall back to a space, which never matches a term.
    terms = [
        term for _, term in sorted(vocabulary.select("term_index", "term").collect())
    ] or [" "]
    return CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="features"
    )


def term_counts(
    cleaned: DataFrame, keys: list[str], vocabulary: DataFrame
) -> DataFrame:
    """Return term counts ``n`` in long format: one row per document and vocabulary term it contains."""
    vectors = term_counter(vocabulary).transform(with_terms(cleaned))
    unwrapped = vectors.select(*keys, unwrap_udt("features").alias("sparse"))
    entries = unwrapped.select(
        *keys,
        inline(arrays_zip("sparse.indices", "sparse.values")).alias("term_index", "n"),
    )
    joined = lookup(entries, vocabulary.select("term_index", "term"), ["term_index"])
    return joined.withColumn("n", col("n").cast("int"))


def build_word_index(cleaned: DataFrame, id_limit: int = WORD_ID_LIMIT) -> DataFrame:
    """Assign ``word_id`` from 1 to ``id_limit - 1`` by descending word frequency. ID 0 is reserved for padding."""
    words = cleaned.select(explode(tokenize_for_index("clean_text")).alias("word"))
    counts = words.groupBy("word").agg(count("*").alias("word_count"))
    ranked = top_rows(counts, [-col("word_count"), "word"], id_limit - 1, "word_id")
    return ranked.select("word", "word_id", "word_count")


def build_word_sequences(
    cleaned: DataFrame,
    id_col: str,
    word_index: DataFrame,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each document's last ``length`` in-vocabulary ``word_ids``, untruncated length and required padding."""
    tokenized = cleaned.select(id_col, tokenize_for_index("clean_text").alias("tokens"))
    return (
        Dictionary(word_index)
        .rewrite(tokenized, id_col, LookupStep("encode", "word_id"))
        .select(
            id_col,
            last_items("tokens", length).alias("word_ids"),
            F.size("tokens").alias("n_known"),
            greatest(length - F.size("tokens"), lit(0)).alias("n_padding"),
        )
    )
