"""Check line-level cleaning against a pure Python reference and hand-computed cases. All texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import assert_results_equal, records, rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text
from tests.llm.test_periodic_runs import split_words
from tickmood.llm.quality_rules import (
    LINE_RULES,
    QualityRules,
    clean_by_rules,
    evaluate_quality_rules,
    with_quality_rules,
)
from tickmood.llm.queries import quality_rule_verdicts
from tickmood.llm.queries_sql import QUALITY_RULE_RESULTS

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
STORY = "The ferry left at dawn, as it always did.\n\nNobody on the quay knew that it would be the last crossing."


def evaluate_rules(*texts, rules=QualityRules()):
    return pa.table(
        evaluate_quality_rules(pa.array(texts, pa.string()), rules)
    ).to_pylist()


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols, failed = re.findall("[#*$%&|<>]", text or ""), len(
        words
    ) < 10 or 100 * len(repeated) > 20 * len(words)
    return [
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    ]


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aaé  \n\n\r#. ", "a a a ", "b.\n"])).map("".join),
        min_size=1,
    )
)
def test_metrics_match_reference_and_character_counts_reconcile(texts):
    for text, row in zip(texts, evaluate_rules(*texts), strict=True):
        assert [row[name] for name in METRIC_COLUMNS] == reference_metrics(text)
        assert row == evaluate_rules(text)[0]
        assert row["word_chars"] - row["lost_chars"] == len(
            "".join(split_words(row["clean_text"]))
        )
        assert row["kept"] == (
            not row["base_failed"] and 2 * row["lost_chars"] <= row["word_chars"]
        )


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("This site uses COOKIES.", "boilerplate"),
        ("© 2024 Example. Tous droits réservés.", "boilerplate"),
        ("The ferry left at dawn, as it always did.", "boilerplate"),
        ("World | Sport | Weather | Jobs.", "navigation"),
        ("Shop > Garden > Tools.", "navigation"),
        ("« Previous page - Next page »", "navigation"),
        ("Read more...", "navigation"),
        ("A heading without a stop", "punctuation"),
        ("WIN!! BIG!! NOW!!", "punctuation"),
        ("cheap$$$ pills### today.", "punctuation"),
        ("She asked: “Is it far?” \r", None),
        ("They went home.", None),
        ("Costs rose 5% to $3 | a record.", None),
        ("渡船在黎明时出发。", None),
        (
            f"Its privacy policy was debated {' '.join(map(str, range(30)))} times. [12]",
            None,
        ),
        ("1. Introduction", "punctuation"),
    ],
)
def test_line_is_attributed_to_first_failed_rule(line, rule):
    (row,) = evaluate_rules(f"{STORY}\n{line}")
    assert {name: row[f"n_{name}_lines"] for name in LINE_RULES} == {
        name: name == rule for name in LINE_RULES
    }
    assert row["clean_text"] == (STORY if rule else f"{STORY}\n{line}")


def test_text_is_rejected_only_beyond_each_threshold():
    sentence = "a b c d e f g h i."
    filler = " ".join(map(str, range(39)))
    texts = [sentence, f"{sentence}\n{'x' * 10}", f"{sentence}\n{'x' * 11}"]
    texts += [f"a b c d e a b c d e {filler} end.", f"a b c d e a b c d e {filler}."]
    assert [row["reason"] for row in evaluate_rules(*texts)] == [
        "short",
        None,
        "lost",
        None,
        "repetitive",
    ]


def test_phrase_lists_can_be_overridden_or_empty():
    (row,) = evaluate_rules(
        f"{STORY}\nRead more.",
        rules=QualityRules(notices=("at dawn, as",), menu_labels=()),
    )
    assert row["clean_text"] == STORY.partition("\n")[2] + "\nRead more."


@pytest.mark.parametrize(
    "docs",
    [[*make_edge_case_documents(), (7, generate_text(3, 400_000))], []],
    ids=["odd rows", "no rows"],
)
def test_metrics_cover_full_text_of_every_row(docs):
    result_rows = records(
        with_quality_rules(make_documents_df(docs).withColumn("kept", lit("replaced")))
    )
    assert sorted(
        ((row["doc_id"], row["text"]) for row in result_rows), key=repr
    ) == sorted(docs, key=repr)
    for row in result_rows:
        assert [row[name] for name in METRIC_COLUMNS] == reference_metrics(row["text"])
        assert row["kept"] == (row["reason"] is None)


def test_rule_results_match_sql_on_random_texts(spark, work):
    rng = random.Random(0)
    fragments = [
        *"\n\n\n .!”$",
        " | ",
        "Home",
        "READ MORE",
        "Terms of Use",
        "wörd ",
        STORY,
        generate_text(1, 28),
        generate_text(2, 40),
    ]
    random_docs = [
        (1000 + n, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for n in range(1500)
    ]
    text_by_id = dict([*make_edge_case_documents(), *random_docs])
    make_documents_df(
        row for row in text_by_id.items() if row[0] is not None
    ).write.parquet(f"{work}/documents.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{work}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(QUALITY_RULE_RESULTS).to_arrow_table()
    assert set(expected["reason"].to_pylist()) == {None, "short", "repetitive", "lost"}
    assert all(any(expected[f"n_{rule}_lines"].to_pylist()) for rule in LINE_RULES)
    assert_results_equal(quality_rule_verdicts(spark, work), expected)


def test_cleaning_modifies_only_text_column_of_retained_rows():
    docs = [
        (1, f"Home\n{STORY}"),
        (1, f"Home\n{STORY}"),
        (2, None),
        (3, "a | b | c | d | e | f"),
        (None, STORY),
    ]
    input_df = make_documents_df(docs).withColumns(
        {"kept": lit("mine"), "clean_text": lit("mine")}
    )
    cleaned_df = clean_by_rules(input_df)
    assert cleaned_df.dtypes == input_df.dtypes
    assert rows(cleaned_df, "doc_id", "text", "kept") == [
        (doc_id, STORY, "mine") for doc_id in (None, 1, 1)
    ]
    assert (
        cleaned_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
