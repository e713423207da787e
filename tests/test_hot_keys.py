"""Tests that operators which split hot keys across tasks to handle skew match brute-force results."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.building import make_df
from tests.comparing import rows
from tickmood import schemas
from tickmood.operators.lookup import fits_broadcast, lookup, salted_join
from tickmood.operators.ordering import (
    latest_rows,
    running_min,
    trailing_values,
    running_count,
    with_running_aggregates,
)
from tickmood.operators.runs import promotions
from tickmood.operators.sketches import frequent_terms

pytestmark = pytest.mark.usefixtures("many_partitions")


def largest_task_share(df):
    partition_sizes = [
        size for (size,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("n_rows", [0, 1, 50, 3000])
def test_running_aggregates_match_brute_force_for_blocks_shorter_or_longer_than_window(
    n_rows,
):
    rng = random.Random(n_rows)
    input_rows = [
        (rng.choice("aHHHHHHHyz"), position, rng.random())
        for position in rng.sample(range(10**6), n_rows)
    ]
    expected = []
    for key, group in itertools.groupby(sorted(input_rows), lambda row: row[0]):
        values = []
        for _, position, value in group:
            values.append(value)
            expected.append(
                (key, position, value, len(values), min(values), values[-7:])
            )
    values = {
        "n": running_count(),
        "least": running_min("value"),
        "recent": trailing_values("value", 7),
    }
    result_df = with_running_aggregates(
        make_df("key string, place bigint, value double", *input_rows),
        ["key"],
        ["place"],
        **values,
    )
    assert rows(result_df) == expected


def test_running_aggregates_distribute_single_key_across_partitions(spark):
    numbered_df = with_running_aggregates(
        spark.range(20_000).withColumn("key", lit("hot")),
        ["key"],
        ["id"],
        n=running_count(),
    )
    assert numbered_df.where("n <> id + 1").isEmpty()
    assert largest_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join(either_join, how):
    facts_df = make_df(
        "key string, n int",
        *((key, n) for n, key in enumerate(["hot"] * 90 + ["cold", "lost", None] * 5)),
    )
    lookup_df = make_df("key string, value int", ("hot", 1), ("cold", 2), ("unused", 3))
    assert rows(lookup(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = spark.range(30_000).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id end as key"
    )
    joined_df = salted_join(facts_df, spark.range(30_000).toDF("key"), ["key"], "left")
    assert joined_df.count() == 30_000
    assert largest_task_share(joined_df) < 0.1


def test_salted_join_distributes_duplicate_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = spark.range(0, 30_000, 1, 48).selectExpr("if(id % 3 = 0, 0, id) as key")
    joined_df = salted_join(
        facts_df,
        spark.range(30_000).selectExpr("id as key", "-id as value"),
        ["key"],
        "inner",
    )
    assert joined_df.where("value = -key").count() == 30_000
    assert largest_task_share(joined_df) < 0.15


def test_broadcast_limit_counts_bytes_not_rows(configure):
    configure({"spark.tickmood.broadcastLimitBytes": "1000"})
    assert fits_broadcast(make_df("key string", *[("k",)] * 20))
    assert not fits_broadcast(make_df("key string", ("k" * 2000,)))


@pytest.mark.parametrize("count", [0, 1, 25, 500])
def test_latest_rows_matches_full_sort(count):
    rng = random.Random(count)
    input_rows = [
        (datetime(2024, 5, 1) + timedelta(seconds=20 * rng.randrange(30)), row_id)
        for row_id in range(200)
    ]
    expected = sorted(input_rows, key=lambda row: (datetime.max - row[0], row[1]))[
        :count
    ]
    latest_df = latest_rows(
        make_df("time timestamp, id int", *input_rows, (None, 999)), "time", "id", count
    )
    assert rows(latest_df) == sorted(expected)


def test_promotions_when_every_other_run_improves_rmse():
    lines = [
        (line_id, "A", f"Model: m{line_id}, RMSE: {1000 - line_id // 2}")
        for line_id in range(600)
    ]
    history_df = promotions(make_df(schemas.RUN_LOG_SCHEMA, *lines))
    assert rows(
        history_df, "line_id", "previous_rmse", "replaced_by", "n_challengers"
    ) == [
        (
            line_id,
            1001 - line_id / 2 if line_id else None,
            line_id + 2 if line_id < 598 else None,
            1,
        )
        for line_id in range(0, 600, 2)
    ]


def test_term_sketches_stay_within_error_bound_when_over_capacity(spark):
    term_sql = "case when id % 10 = 0 then 'common' when id % 50 = 1 then 'scarce' else concat('w', id) end"
    documents_df = spark.range(0, 50_000, 1, 4).selectExpr(f"{term_sql} as clean_text")
    ((term, est_count, total_terms),) = rows(
        frequent_terms(documents_df, share=0.1, error=0.04)
    )
    assert (term, total_terms) == ("common", 50_000)
    assert abs(est_count - 5000) <= 0.02 * total_terms
