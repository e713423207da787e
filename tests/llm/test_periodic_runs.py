"""Check periodic run detection and grammar queries against brute-force references. All texts are synthetic."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import records
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text
from tickmood.llm import periodic_runs
from tickmood.llm.periodic_runs import (
    RunRule,
    analyse_runs,
    remove_repetitions_batch,
    with_periodic_runs,
    remove_repetitions,
)
from tickmood.llm.recompression import RunLengthGrammar

LOOPS = st.recursive(
    st.sampled_from(["a", "b", "A"]),
    lambda inner: st.lists(inner, max_size=3).map("".join)
    | st.builds(str.__mul__, inner, st.integers(2, 6)),
    max_leaves=8,
).filter(lambda letters: len(letters) < 400)


def split_words(text):
    return re.findall("[^ \t-\r]+", text or "")


def brute_force_runs(words, rule=RunRule()):
    """Find runs by comparing the words with themselves at every shift, keeping each span's smallest period."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.least_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(np.r_[False, ids[period:] == ids[:-period], False])
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= rule.least_length(period)
        ].tolist():
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def plain_cut(text):
    """Remove repetitions by splitting the text after each word and dropping the repeated segments of each run."""
    segments = re.split("(?<=[^ \t-\r])(?![^ \t-\r])", text or "")
    for start, length, period in brute_force_runs(split_words(text)):
        segments[start + period : start + length] = [""] * (length - period)
    return text and "".join(segments)


def assert_matches_brute_force(row, text, rule=RunRule()):
    words = split_words(text)
    runs = brute_force_runs(words, rule)
    assert [tuple(run.values()) for run in row["runs"]] == runs
    assert row["collapsed"] == collapse_runs(words, runs)
    assert (row["n_words"], row["n_dropped"]) == (
        len(words),
        len(words) - len(split_words(row["collapsed"])),
    )


@settings(deadline=None, database=None)
@given(LOOPS.filter(lambda letters: len(letters) > 1), st.integers(0, 99))
def test_grammar_computes_exact_longest_common_extensions(letters, seed):
    values = np.array([0, *letters.encode(), 1])
    left, right = np.array(
        [random.Random(seed + n).sample(range(1, len(values)), 2) for n in range(30)]
    ).T
    grammar = RunLengthGrammar(values, seed)

    def common_prefix_length(first, second):
        return next(index for index, (x, y) in enumerate(zip(first, second)) if x != y)

    expected_after = [
        common_prefix_length(values[i:], values[j:]) for i, j in zip(left, right)
    ]
    assert grammar.agreement_after(left, right).tolist() == expected_after
    expected_before = [
        common_prefix_length(values[:i][::-1], values[:j][::-1])
        for i, j in zip(left, right)
    ]
    assert grammar.agreement_before(left, right).tolist() == expected_before


def test_repetitive_sequence_has_small_shallow_grammar():
    grammar = RunLengthGrammar(np.r_[0, np.tile([2, 3, 3, 4, 2, 5], 50_000), 1])
    assert grammar.n_rules < 40 and grammar.height < 100


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(LOOPS, min_size=1, max_size=4),
    st.sampled_from([RunRule(), RunRule(2, 2), RunRule(9, 3)]),
)
def test_runs_match_brute_force_and_respect_text_boundaries(sequences, rule):
    texts = [" ".join(letters) for letters in sequences]
    for row, text in zip(
        pa.table(analyse_runs(pa.array(texts), rule)).to_pylist(), texts, strict=True
    ):
        assert_matches_brute_force(row, text, rule)


def test_detects_nested_runs_across_multiple_probe_batches(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 3)
    (row,) = pa.table(
        analyse_runs(pa.array(["So\t" + ("no " * 6 + "way\n") * 4 + "No"]), RunRule())
    ).to_pylist()
    assert [tuple(run.values()) for run in row["runs"]] == [
        (1, 6, 1),
        (1, 28, 7),
        (8, 6, 1),
        (15, 6, 1),
        (22, 6, 1),
    ]
    assert row["collapsed"] == "So no way No"


@pytest.mark.parametrize(
    "docs",
    [
        [
            *make_edge_case_documents(),
            (7, f"{generate_text(1, 700)} " * 5),
            (8, "la " * 9000),
        ],
        [],
    ],
)
def test_analyses_full_text_of_every_row_and_preserves_columns(docs):
    input_df = make_documents_df(docs).withColumns(
        {"analysis": lit("mine"), "runs": lit("replaced")}
    )
    result_df = with_periodic_runs(input_df)
    assert result_df.columns == [*input_df.columns, "n_words", "n_dropped", "collapsed"]
    result_rows = records(result_df)
    assert sorted(
        ((row["doc_id"], row["text"]) for row in result_rows), key=repr
    ) == sorted(docs, key=repr)
    for row in result_rows:
        assert_matches_brute_force(row, row["text"])


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(LOOPS, min_size=1, max_size=4), st.randoms(use_true_random=True))
def test_removing_repetitions_preserves_all_other_bytes(sequences, rng):
    def add_whitespace(letters):
        body = "".join(
            rng.choice([" ", "\n\n", "\t\x0b "]) + letter.replace("b", "bé")
            for letter in letters
        )
        return body[rng.randrange(2) :] + rng.choice(["", "\r\n"])

    texts = list(map(add_whitespace, sequences))
    assert remove_repetitions_batch(
        pa.array(["skipped", *texts])[1:], RunRule()
    ).to_pylist() == list(map(plain_cut, texts))


@pytest.mark.parametrize(
    "docs",
    [
        [*make_edge_case_documents(), (7, "Hm.\n\nI am" + " so very" * 9 + "\nglad. ")],
        [],
    ],
)
def test_only_texts_with_repetitions_are_modified(docs):
    input_df = make_documents_df(docs).withColumn("cut", lit("mine"))
    result_df = remove_repetitions(input_df)
    expected = [
        (doc_id, "Hm.\n\nI am so very\nglad. " if "so very" in (text or "") else text)
        for doc_id, text in docs
    ]
    assert result_df.dtypes == input_df.dtypes
    assert sorted(
        ((row["doc_id"], row["text"]) for row in records(result_df)), key=repr
    ) == sorted(expected, key=repr)


def test_24_mb_text_stays_within_documented_memory_limit():
    text = f"{generate_text(2, 100_000)} " * 34
    texts = pa.array([text])
    tracemalloc.start()
    analysis = analyse_runs(texts, RunRule())
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {"start": 0, "length": 3_400_000, "period": 100_000} in analysis["runs"][
        0
    ].as_py()
    assert texts.nbytes > 24e6 and peak_bytes < 15 * texts.nbytes
