"""Text tokenization and n-gram helpers. Text is not normalised or truncated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

from tickmood.functions.columns import ColumnOrName, last_items

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
# A run of letters, numbers and underscores, or any other single non-whitespace code point.
_TOKEN = rf"{_WORD_CHARACTER}+|\P{{IsWhite_Space}}"
# Like _TOKEN, but excludes the 32 ASCII punctuation marks (including the underscore) as standalone tokens.
_TOKEN_WITHOUT_PUNCTUATION = (
    rf"{_WORD_CHARACTER}{{2,}}|[^\p{{IsWhite_Space}}\p{{Punct}}]"
)
# Term counts ignore one-character words.
_COUNTED_WORD = rf"{_WORD_CHARACTER}{{2,}}"
# The word index splits on spaces and on ASCII punctuation other than the apostrophe.
_INDEXED_WORD = r"[^ !-&(-/:-@\[-`{-~]+"


def tokens(text: ColumnOrName, keep_punctuation: bool = True) -> Column:
    """Tokenize text into words and symbols, preserving order and case. Optionally drop ASCII punctuation."""
    return regexp_extract_all(
        text, lit(_TOKEN if keep_punctuation else _TOKEN_WITHOUT_PUNCTUATION), 0
    )


def tokenize_for_counts(clean_text: ColumnOrName) -> Column:
    """Split text into lowercase words for term counts."""
    return regexp_extract_all(lower(clean_text), lit(_COUNTED_WORD), 0)


def unigrams_and_bigrams(words: ColumnOrName) -> Column:
    """Return an array of the words followed by their space-separated bigrams."""
    n_bigrams = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda first, second: concat(first, lit(" "), second),
    )
    return concat(words, bigrams)


def tokenize_for_index(clean_text: ColumnOrName) -> Column:
    """Split text into lowercase words for the word index."""
    return regexp_extract_all(lower(clean_text), lit(_INDEXED_WORD), 0)


def pad_sequence(ids: ColumnOrName, length: int) -> Column:
    """Left-pad with zeros or truncate from the left to exactly ``length`` ids."""
    return concat(array_repeat(lit(0), length - size(ids)), last_items(ids, length))
