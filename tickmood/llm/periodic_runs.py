"""Detect consecutively repeated word sequences (periodic runs), typical of broken pages and looping text generators.

A run of period ``q`` contains a long span where each word equals the word ``q`` positions later, so probing with that
span's length as the stride always hits it. Across all periods the probes form a harmonic grid of ``n log n`` positions.
Each matching probe is extended in both directions using the text's run-length grammar to get the run's exact bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tickmood.llm.arrays import Ragged, concat_ranges, run_starts
from tickmood.llm.frames import quoted, unique_column_name
from tickmood.llm.recompression import RunLengthGrammar
from tickmood.llm.word_lists import (
    dense_ids,
    filter_list_values,
    split_words,
    sums_by_row,
    with_analysis,
)

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_FIELDS = {
    "n_words": pa.int64(),
    "runs": pa.list_(_RUN_TYPE),
    "n_dropped": pa.int64(),
    "collapsed": pa.string(),
}
_PROBES_AT_ONCE = 1 << 17
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run needs at least ``least_words`` words and ``least_repeats`` repeats of its period."""

    least_words: int = 6
    least_repeats: int = 4

    def __post_init__(self) -> None:
        if self.least_repeats < 2:
            raise ValueError("least_repeats must be at least 2")

    def least_length(self, period: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.least_words, self.least_repeats * period)


def with_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), text_col: str = "text"
) -> DataFrame:
    """Add the ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` columns, computed over each full text.

    A run is a maximal periodic span of words, reported with its smallest ``period``. Runs may overlap, and are
    sorted by ``start`` (a zero-based word index) and then by period. Words are compared exactly. ``collapsed`` omits
    the ``n_dropped`` words that lie in a run after its first period, and joins the rest with single spaces.

    A null or blank text has no words and no runs. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Existing columns with one of the four names are replaced, and others are kept.
    A task needs memory of about 20 times the size of its longest text.
    """
    return with_analysis(
        docs, text_col, _FIELDS, lambda texts: analyse_runs(texts, rule)
    )


def remove_repetitions(
    docs: DataFrame, rule: RunRule = RunRule(), text_col: str = "text"
) -> DataFrame:
    """Remove the words that :func:`with_periodic_runs` drops from each text, keeping all rows and columns.

    Each word is removed along with its preceding whitespace. All other bytes are preserved, so lines and paragraphs
    are retained, and a text without runs is unchanged, even if it is null or blank.
    """
    tmp_col = unique_column_name(docs, "cut")
    df = with_analysis(
        docs,
        text_col,
        {tmp_col: pa.string()},
        lambda texts: {tmp_col: remove_repetitions_batch(texts, rule)},
    )
    return df.withColumn(
        text_col, when(isnotnull(quoted(text_col)), col(tmp_col))
    ).drop(tmp_col)


def analyse_runs(texts: pa.Array, rule: RunRule) -> dict:
    """Compute the output columns of :func:`with_periodic_runs` for a batch of texts."""
    words = split_words(texts)
    offsets = words.offsets.to_numpy().astype(np.int64)
    starts, ends, periods = _find_runs(*dense_ids(words.values), offsets, rule)
    retained_words = filter_list_values(
        words, _retained_word_mask(starts, ends, periods, offsets[-1])
    )
    run_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, ends - starts, periods], type=_RUN_TYPE
    )
    return {
        "n_words": np.diff(offsets),
        "runs": pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs),
        "n_dropped": np.diff(offsets - retained_words.offsets.to_numpy()),
        "collapsed": pc.binary_join(retained_words, " "),
    }


def remove_repetitions_batch(texts: pa.Array, rule: RunRule) -> pa.Array:
    """Compute the output texts of :func:`remove_repetitions` for a batch that contains no nulls."""
    words = split_words(texts)
    text_bytes = Ragged.of_bytes(texts)
    offsets = words.offsets.to_numpy().astype(np.int64)
    keep_mask = _retained_word_mask(
        *_find_runs(*dense_ids(words.values), offsets, rule), offsets[-1]
    )
    in_word = _IS_WORD_BYTE[text_bytes.values]
    continues_word = np.append(in_word, False)
    continues_word[text_bytes.offsets] = False
    # A text's first word is always kept, which also preserves the previous text's trailing whitespace.
    widths = np.diff(
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        prepend=0,
        append=len(in_word),
    )
    lengths = text_bytes.lengths - sums_by_row(widths[:-1] * ~keep_mask, offsets)
    cleaned_bytes = Ragged.of_lengths(
        text_bytes.values[np.repeat(np.append(keep_mask, True), widths)], lengths
    )
    return cleaned_bytes.as_binary().cast(pa.string())


def _retained_word_mask(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray, n_words: int
) -> np.ndarray:
    """Return a mask of words to keep, excluding those that lie in any run after its first period."""
    coverage_deltas = np.zeros(n_words + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, ends, -1)
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0


def _find_runs(
    ids: np.ndarray, n_ids: int, offsets: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return each run's start, end and period, sorted by start and period. Positions are batch-wide word indices."""
    # Unique sentinels around each text stop matches from crossing text boundaries, so the texts can share a grammar.
    delimited_ids = np.insert(ids, offsets, n_ids + np.arange(len(offsets)))
    sentinel_positions = offsets + np.arange(len(offsets))
    grammar = RunLengthGrammar(delimited_ids)
    runs = np.zeros((3, 0), np.int64)
    for positions, periods in _iter_probe_batches(
        sentinel_positions[:-1] + 1, np.diff(offsets), rule
    ):
        matches = np.flatnonzero(
            delimited_ids[positions] == delimited_ids[positions + periods]
        )
        positions = positions[matches]
        periods = periods[matches]
        starts = positions - grammar.agreement_before(positions, positions + periods)
        ends = (
            positions
            + periods
            + grammar.agreement_after(positions, positions + periods)
        )
        meets_min_length = ends - starts >= rule.least_length(periods)
        runs = _keep_smallest_periods(
            np.hstack([runs, np.stack([starts, ends, periods])[:, meets_min_length]])
        )
    runs[:2] -= np.searchsorted(sentinel_positions, runs[0])
    return runs[:, np.lexsort(runs[[2, 0]])]


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period.

    Many probes hit the same run, including at multiples of its period, and all of them find the same bounds.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_starts(runs[0]) | run_starts(runs[1])]


def _iter_probe_batches(
    text_starts: np.ndarray, n_words: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-limited batches of positions and periods to probe in the texts beginning at ``text_starts``."""
    n_periods = np.where(n_words >= rule.least_words, n_words // rule.least_repeats, 0)
    periods = concat_ranges(1, n_periods)
    strides = rule.least_length(periods) - periods
    counts = (np.repeat(n_words, n_periods) - periods) // strides
    cumulative_counts = np.cumsum(counts)
    origins = (
        np.repeat(text_starts, n_periods)
        - 1
        + strides * (1 + counts - cumulative_counts)
    )
    for start in range(0, int(counts.sum()), _PROBES_AT_ONCE):
        batch_counts = np.diff(
            cumulative_counts.clip(start, start + _PROBES_AT_ONCE), prepend=start
        )
        period_idx = np.repeat(np.arange(len(batch_counts)), batch_counts)
        yield origins[period_idx] + strides[period_idx] * np.arange(
            start, start + len(period_idx)
        ), periods[period_idx]
