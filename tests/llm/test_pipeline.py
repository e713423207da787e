"""Test the pipeline on a synthetic corpus with low-quality documents, exact duplicates and near-duplicates."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table
from tests.comparing import rows
from tests.llm.corpus import make_documents_df, replace_words, generate_text
from tests.llm.test_quality import make_labelled_docs

LABELLED = make_labelled_docs(range(1000, 1300))
ORIGINAL = generate_text(5, 400)
DROPPED_DOCS = [
    (2, ORIGINAL),
    (3, ORIGINAL),
    (4, replace_words(ORIGINAL, 3, 0)),
    (5, None),
    (6, ""),
    (8, generate_text(8, 50)),
]
RETAINED_DOCS = [
    (1, f" {ORIGINAL}"),
    (7, replace_words(ORIGINAL, 40, 0)),
    (8, generate_text(8, 50)),
    (9, generate_text(9, 20_000)),
]
RETAINED_DOCS += [(None, generate_text(10, 50))]


def write_input_tables(work_dir, docs, labels):
    make_documents_df(docs).write.parquet(f"{work_dir}/documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        f"{work_dir}/labels.parquet",
    )
    return work_dir


@pytest.fixture
def seen(monkeypatch):
    """Record the schema and document ids of each stage's input."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = docs.dtypes, [
                doc_id for (doc_id,) in rows(docs.select("doc_id"))
            ]
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_drops_expected_rows_and_clean_documents_are_packed(
    spark, work, seen
):
    docs = [row[:2] for row in LABELLED] + DROPPED_DOCS + RETAINED_DOCS
    labels = [row[::2] for row in LABELLED]
    chunks_df = corpus_pipeline.run(spark, write_input_tables(work, docs, labels))
    clean_ids = [doc_id for doc_id, label in labels if label]
    assert all(dtypes == make_documents_df([]).dtypes for dtypes, _ in seen.values())
    assert seen["exact_dedup"][1] == [None, 1, 2, 3, 4, 7, 8, 8, 9, *clean_ids]
    assert seen["near_dedup"][1] == [None, 1, 4, 7, 8, 9, *clean_ids]
    assert seen["packing"][1] == [None, 1, 7, 8, 9, *clean_ids]
    token_counts = rows(chunks_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert [
        doc_id for doc_id, n_tokens, n_packed in token_counts if n_tokens == n_packed
    ] == seen["packing"][1]


def test_removes_near_duplicates_but_keeps_blank_texts_and_null_ids(spark, work):
    expected = [
        (1, ORIGINAL),
        (1, ORIGINAL),
        (None, ORIGINAL),
        (3, None),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    deduped_df = corpus_pipeline.drop_near_copies(
        spark, make_documents_df([*expected, (2, replace_words(ORIGINAL, 3, 0))]), work
    )
    assert deduped_df.dtypes == make_documents_df([]).dtypes
    assert sorted(rows(deduped_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark, work):
    assert rows(corpus_pipeline.run(spark, write_input_tables(work, [], []))) == []
