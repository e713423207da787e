"""Tests for text preprocessing, with both broadcast and non-broadcast lexicons."""

import pytest

from tests.awkward import LEXICON
from tests.building import make_df
from tests.comparing import assert_results_equal, rows, run_sql
from tickmood import schemas
from tickmood.operators.dictionary import Dictionary
from tickmood.operators.text import (
    clean_text,
    fit_vocabulary,
    build_word_index,
    term_counts,
    build_word_sequences,
)
from tickmood.queries import text, text_sql


def make_documents_df(*texts, column="text"):
    return make_df(f"id int, {column} string", *enumerate(texts))


def make_clean_text_df(*texts):
    return make_documents_df(*texts, column="clean_text")


@pytest.fixture
def lexicon():
    return make_df(schemas.LEXICON_SCHEMA, *LEXICON)


def test_stop_word_removal_ignores_case_and_lemmatization_requires_exact_match(
    either_join, lexicon
):
    documents_df = make_documents_df("The gains, Gains gain!", "ΟΔΟΣ of", "", "was Big")
    cleaned_df = clean_text(
        documents_df, "text", "id", Dictionary(lexicon), keep_punctuation=True
    )
    assert rows(cleaned_df, "id", "clean_text", "n_tokens", "n_unlisted") == [
        (0, "gain , Gains gained bang", 5, 2),
        (1, "", 0, 0),
        (2, "", 0, 0),
        (3, "the HUGE", 2, 0),
    ]


def test_both_cleaning_strategies_match_sql_on_edge_cases(
    either_join, spark, data_dirs
):
    data_dir = data_dirs["awkward"]
    assert_results_equal(
        text.clean_article_text(spark, data_dir),
        run_sql(text_sql.CLEAN_ARTICLES, data_dir),
    )


def test_vocabulary_drops_only_terms_above_max_document_frequency():
    vocabulary_df = fit_vocabulary(make_clean_text_df(*["all x most most"] * 9, "ALL"))
    assert rows(vocabulary_df) == [
        ("all most", 0, 9, 9),
        ("most", 1, 18, 9),
        ("most most", 2, 9, 9),
    ]


def test_vocabulary_keeps_most_frequent_terms_indexed_in_code_point_order():
    vocabulary_df = fit_vocabulary(
        make_clean_text_df("zz", "zz", "bb", "aa", "cc"), size=3
    )
    assert rows(vocabulary_df, "term_index", "term") == [
        (0, "aa"),
        (1, "bb"),
        (2, "zz"),
    ]


def test_bigrams_are_built_before_dropping_out_of_vocabulary_words(either_join):
    vocabulary_df = make_df("term string, term_index int", ("aa", 0), ("aa bb", 1))
    counts_df = term_counts(
        make_clean_text_df("aa unknown bb aa", "aa . bb", "bb"), ["id"], vocabulary_df
    )
    assert rows(counts_df, "id", "term", "n") == [
        (0, "aa", 2),
        (1, "aa", 1),
        (1, "aa bb", 1),
    ]


def test_sequences_are_truncated_to_last_in_vocabulary_words(either_join):
    word_index_df = build_word_index(
        make_clean_text_df("it's B-b a", "b c"), id_limit=4
    )
    assert rows(word_index_df, "word_id", "word") == [(1, "b"), (2, "a"), (3, "c")]
    sequences_df = build_word_sequences(
        make_clean_text_df("A it's b c b", "it's"), "id", word_index_df, length=3
    )
    assert rows(sequences_df) == [(0, [1, 3, 1], 4, 0), (1, [], 0, 3)]
