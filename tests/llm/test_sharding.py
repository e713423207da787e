"""Tests for histogram sort: shard balance, ordering, slot assignment and the physical plan."""

import itertools
import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.building import make_df
from tests.comparing import records, rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text
from tickmood.llm.sharding import histogram_sort, shard_documents, write_shards


def group_by_shard(result):
    shards = defaultdict(list)
    for row in sorted(records(result), key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_shard_sizes_are_balanced_despite_hot_key(many_partitions):
    texts = [generate_text(seed, seed % 50) for seed in range(1200)] + [
        generate_text(1, 30)
    ] * 600
    shards = group_by_shard(
        shard_documents(make_documents_df(enumerate(texts)), shards=7, tolerance=0)
    )
    sizes = [sum(row["size"] for row in shard) for shard in shards.values()]
    max_row_size = max(len(text.encode()) + 16 for text in texts)
    assert list(shards) == list(range(7))
    assert all(abs(size - sum(sizes) / 7) <= max_row_size for size in sizes)


@pytest.mark.parametrize(("long_words", "tolerance"), [(600, 0), (0, 0.1)])
def test_only_oversized_groups_are_split_across_shards(
    many_partitions, long_words, tolerance
):
    hot_text = generate_text(1, 30)
    small_groups = [
        generate_text(seed, 20 + seed % 40) for seed in range(2, 150) for _ in range(6)
    ]
    texts = [*small_groups, *[hot_text] * 500, generate_text(0, long_words)]
    shards = group_by_shard(
        shard_documents(
            make_documents_df(enumerate(texts)), shards=11, tolerance=tolerance
        )
    )
    shard_ids_by_text = defaultdict(set)
    for shard_id, shard in shards.items():
        for row in shard:
            shard_ids_by_text[row["text"]].add(shard_id)
    assert [
        text for text, shard_ids in shard_ids_by_text.items() if len(shard_ids) > 1
    ] == [hot_text]
    end_offsets = list(
        itertools.accumulate(
            sum(row["size"] for row in shard) for shard in shards.values()
        )
    )
    max_deviation = max(
        tolerance * end_offsets[-1] / 11,
        max(len(text.encode()) + 16 for text in texts) / 2,
    )
    assert all(
        abs(end - i * end_offsets[-1] / 11) <= max_deviation
        for i, end in enumerate(end_offsets, 1)
    )


def test_written_shards_contain_all_texts_in_slot_order(work, many_partitions):
    sharded_df = shard_documents(
        make_documents_df(make_edge_case_documents()), shards=3
    )
    write_shards(sharded_df, f"{work}/shards")
    for shard_id, shard in group_by_shard(sharded_df).items():
        parts = [
            pq.read_table(file).to_pylist()
            for file in Path(work).glob(f"shards/shard={shard_id}/*.parquet")
        ]
        written_rows = [
            row
            for part in sorted(parts, key=lambda part: part[0]["slot"])
            for row in part
        ]
        assert [(row["slot"], row["text"]) for row in written_rows] == [
            (row["slot"], row["text"]) for row in shard
        ]


def test_shards_match_sorted_rows_split_nearest_to_byte_targets(many_partitions):
    rng = random.Random(0)
    key_sizes = [
        (key, rng.randrange(1, 10**6))
        for key in rng.sample(range(-(10**12), 10**12), 500)
    ]
    offsets = list(
        itertools.accumulate((size for _, size in sorted(key_sizes)), initial=0)
    )
    boundaries = [
        min(range(501), key=lambda i: abs(offsets[i] - shard_id * offsets[-1] / 7))
        for shard_id in range(8)
    ]
    result_df = histogram_sort(
        make_df("key bigint, n bigint", *key_sizes),
        col("key"),
        lit(0),
        col("n"),
        7,
        tolerance=0,
    )
    actual = [
        [(row["key"], row["n"]) for row in shard]
        for shard in group_by_shard(result_df).values()
    ]
    assert actual == [
        sorted(key_sizes)[start:end] for start, end in itertools.pairwise(boundaries)
    ]


def test_shards_are_balanced_and_sorted_with_skewed_keys():
    keys = [
        -(2**63),
        2**63 - 1,
        *range(300),
        *(2**power for power in range(10, 60)),
        *[5] * 148,
    ]
    input_df = make_df("id bigint, key bigint", *enumerate(keys))
    shards = group_by_shard(
        histogram_sort(input_df, col("key"), col("id"), lit(1), shards=5, tolerance=0)
    )
    assert [len(shard) for shard in shards.values()] == [100] * 5
    assert [row["key"] for shard in shards.values() for row in shard] == sorted(keys)


@pytest.mark.parametrize(
    ("docs", "shards"), [(make_edge_case_documents(), 40), ([(1, None)], 1), ([], 40)]
)
def test_assigns_slot_to_every_row_and_preserves_columns(docs, shards):
    stale_columns = dict.fromkeys(["size", "shard", "slot"], lit("stale"))
    result = shard_documents(
        make_documents_df(docs).withColumns(stale_columns), shards
    ).toArrow()
    assert set(group_by_shard(result)) <= set(range(shards))
    expected = [
        (doc_id, len((text or "").encode()) + 16, "position", "range", "a.b")
        for doc_id, text in docs
    ]
    assert sorted(
        rows(result, "doc_id", "size", "position", "range", "a.b"), key=repr
    ) == sorted(expected, key=repr)


def test_plan_has_one_shuffle_and_no_python_udfs(capsys):
    shard_documents(
        make_df("doc_id bigint, text string", *make_edge_case_documents()), 4
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
