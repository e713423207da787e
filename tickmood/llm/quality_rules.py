"""Rule-based quality filtering: remove non-prose lines, then reject documents with too much content removed.

The line rules follow Raffel et al., "Exploring the Limits of Transfer Learning" (2020) and Penedo et al., "The
RefinedWeb Dataset" (2023). The checks on length and repetition follow Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tickmood.llm.arrays import Ragged
from tickmood.llm.frames import quoted
from tickmood.llm.word_lists import (
    dense_ids,
    filter_list_values,
    split_words,
    sums_by_row,
    with_analysis,
)

LINE_RULES = ["boilerplate", "navigation", "punctuation"]
SYMBOLS = "#*$%&|<>"

# Common website boilerplate phrases and navigation menu labels.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
    "spdx-license-identifier",
)
MENU_LABELS = (
    "about us",
    "add to cart",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SENTENCE_END = r"""[.!?…:;。！？؟।][\s"'”’“»)\]」』]*"""
_SEPARATOR = r"\s[|>»›•·/]\s"
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "lost_chars",
]
_FIELDS = {
    **dict.fromkeys(
        [*_COUNT_COLUMNS, *(f"n_{rule}_lines" for rule in LINE_RULES)], pa.int64()
    ),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "reason": pa.string(),
    "clean_text": pa.string(),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for quality filtering. Ratios are integer percentages to keep comparisons exact.

    A non-blank line is removed by the first rule it fails:

    - ``boilerplate``: it duplicates an earlier line or contains one of the ``notices``.
    - ``navigation``: it has only ``menu_labels``, or two or more separators reaching ``separator_percent`` of its words.
    - ``punctuation``: it lacks terminal punctuation, or has more symbols and exclamation marks than words.

    A line longer than ``paragraph_words`` may contain a notice and have one trailing word, such as a footnote or link.

    A document is rejected as ``short`` if it has fewer than ``least_words`` words, as ``repetitive`` if more than
    ``repeat_percent`` of its words are in repeated n-grams of ``window`` words, or as ``lost`` if more than
    ``loss_percent`` of its non-whitespace characters were removed.
    """

    notices: tuple[str, ...] = BOILERPLATE_PHRASES
    paragraph_words: int = 30
    menu_labels: tuple[str, ...] = MENU_LABELS
    separator_percent: int = 20
    least_words: int = 10
    window: int = 5
    repeat_percent: int = 20
    loss_percent: int = 50


def with_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, ``clean_text``, a ``kept`` flag and a rejection ``reason`` for each full text.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the lines removed
    per rule (e.g. ``n_navigation_lines``) and their ``lost_chars``. ``base_failed`` flags texts that are short or
    repetitive before cleaning. Words are split on ASCII whitespace and lines on line feeds.

    Null text is treated as empty and rejected as short. Rows are evaluated independently, so duplicates are preserved
    and empty input gives empty output. Other columns are preserved unless they share a name with an output column.
    Each task needs about 15 times the size of its longest text in memory.
    """
    return with_analysis(
        docs, text_col, _FIELDS, lambda texts: evaluate_quality_rules(texts, rules)
    )


def clean_by_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`with_quality_rules`, with cleaned text and all other columns unchanged."""
    nested_df = docs.select(
        struct(*map(quoted, docs.columns)).alias("row"),
        col(quoted(text_col)).alias("text"),
    )
    valid_df = with_quality_rules(nested_df, rules).where("kept")
    return valid_df.select(
        col("row").withField(quoted(text_col), col("clean_text")).alias("row")
    ).select("row.*")


def evaluate_quality_rules(texts: pa.Array, rules: QualityRules) -> dict:
    """Compute the output columns of :func:`with_quality_rules` for a batch of texts."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.values
    line_offsets = lines_by_text.offsets.to_numpy()
    words_by_line = split_words(lines)
    word_offsets = words_by_line.offsets.to_numpy()
    line_bytes = Ragged.of_bytes(lines)
    line_words = np.diff(word_offsets)
    line_symbols = _count_characters(line_bytes, SYMBOLS)
    line_chars = sums_by_row(
        pc.utf8_length(words_by_line.values).to_numpy(), word_offsets
    )
    is_duplicate = _duplicate_mask(dense_ids(lines)[0], line_offsets) & (line_words > 0)

    has_excess_symbols = line_symbols + _count_characters(line_bytes, "!") > line_words
    failures = [
        is_duplicate | _is_boilerplate(lines, line_words, rules),
        _is_navigation(lines, line_words, rules),
        has_excess_symbols | ~_has_terminal_punctuation(lines, line_words, rules),
    ]
    failed_rule = np.select(
        [line_words == 0, *failures], [-1, *range(len(failures))], -1
    )

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return sums_by_row(values, line_offsets)

    n_words, word_chars, lost_chars = map(
        sum_by_text, (line_words, line_chars, line_chars * (failed_rule >= 0))
    )
    n_repeat_words = _count_repeated_ngram_words(
        dense_ids(words_by_line.values)[0], word_offsets[line_offsets], rules.window
    )
    is_short = n_words < rules.least_words
    is_repetitive = 100 * n_repeat_words > rules.repeat_percent * n_words
    exceeds_max_loss = 100 * lost_chars > rules.loss_percent * word_chars
    reason = np.select(
        [is_short, is_repetitive, exceeds_max_loss], ["short", "repetitive", "lost"], ""
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_by_text(line_symbols),
        "n_dup_lines": sum_by_text(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "lost_chars": lost_chars,
        **{
            f"n_{rule}_lines": sum_by_text(failed_rule == rule_idx)
            for rule_idx, rule in enumerate(LINE_RULES)
        },
        "base_failed": is_short | is_repetitive,
        "kept": reason == "",
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
        "clean_text": pc.binary_join(
            filter_list_values(lines_by_text, failed_rule < 0), "\n"
        ),
    }


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(map(re.escape, phrases)) or r"[^\s\S]") + ")"


def _has_terminal_punctuation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    has_allowed_suffix = (n_words > rules.paragraph_words) & _matches(
        lines, rf"{_SENTENCE_END}\S+\s*$"
    )
    return has_allowed_suffix | _matches(lines, f"{_SENTENCE_END}$")


def _is_boilerplate(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words <= rules.paragraph_words) & _matches(
        lines, _alternation_pattern(rules.notices)
    )


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, _SEPARATOR).to_numpy()
    is_link_list = (n_separators >= 2) & (
        100 * n_separators >= rules.separator_percent * n_words
    )
    return is_link_list | _matches(
        lines, rf"^[^\pL\pN]*(?:{_alternation_pattern(rules.menu_labels)}[^\pL\pN]*)+$"
    )


def _count_characters(texts: Ragged, characters: str) -> np.ndarray:
    """Count the given ASCII characters in each text. ASCII bytes never occur inside a multi-byte UTF-8 character."""
    is_target = np.zeros(256, bool)
    is_target[list(characters.encode())] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(is_target[texts.values]), texts.offsets)
    )


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return dense_ids(first.astype(np.int64) << 32 | second)[0]


def _duplicate_mask(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag ids already seen in the same row. Relies on new dense ids being assigned in ascending order."""
    row_scoped_ids = _pair_ids(Ragged(ids, offsets).row_numbers(), ids)
    return (
        row_scoped_ids
        <= np.maximum.accumulate(np.concatenate([[-1], row_scoped_ids]))[:-1]
    )


def _count_repeated_ngram_words(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count each text's words covered by repeated n-grams, extending prefixes word by word and pruning unique ones."""
    ngram_ids = Ragged(word_ids, offsets).row_numbers()
    starts = np.flatnonzero(
        np.arange(ngram_size, len(word_ids) + ngram_size) <= offsets[1:][ngram_ids]
    )
    ngram_ids = ngram_ids[starts]
    for shift in range(ngram_size):
        ngram_ids = _pair_ids(ngram_ids, word_ids[starts + shift])
        repeated_idx = np.flatnonzero((np.bincount(ngram_ids) > 1)[ngram_ids])
        starts = starts[repeated_idx]
        ngram_ids = ngram_ids[repeated_idx]
    n_covered = np.diff(starts, append=len(word_ids)).clip(max=ngram_size)
    return sums_by_row(n_covered, np.searchsorted(starts, offsets))
