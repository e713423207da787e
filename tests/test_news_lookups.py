"""Tests that indexed search and stored ID lookups match full scans while reading less. All articles are synthetic."""

import io
import random
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, md5, timestamp_seconds, when

from tests.building import make_df
from tests.comparing import rows
from tickmood import schemas
from tickmood.operators.lookup import MAX_PUSHDOWN_KEYS
from tickmood.operators.news import search
from tickmood.plans.article_index import ArticleIndex
from tickmood.ranges import DayRange
from tickmood.sources.row_groups import fetch_rows, locate_rows, opened, read_rows_at
from tickmood.sources.tables import news_table

PERIOD = DayRange.parse("2024-05-02", "2024-05-03", "+07:00")
TIMES = [
    "soon",
    *(f"2024-05-0{day}T{hour}:00:00Z" for day in (1, 2, 3) for hour in (10, 20)),
]
TEXT_FRAGMENTS = [
    "ab",
    "AB",
    "bc",
    "a",
    "c",
    " ",
    "\n",
    "É",
    "é",
    "😀",
    ".*",
    "%",
    "\\",
]


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


class CountingFile(pq.ParquetFile):
    n_rows_read = 0

    def read_row_groups(self, *args, **options):
        table = super().read_row_groups(*args, **options)
        self.n_rows_read += len(table)
        return table


@pytest.fixture
def fixed_plans(configure):
    configure({"spark.sql.adaptive.enabled": "false"})


def test_indexed_search_matches_full_scan(spark, work):
    rng = random.Random(0)

    def make_article(msg_id):
        title, description = (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(limit))) or None
            for limit in (4, 30)
        )
        return {
            "msg_id": msg_id,
            "title": title,
            "description": description,
            "date_time": rng.choice(TIMES),
        }

    articles = [make_article(msg_id) for msg_id in range(900)]
    index = ArticleIndex(spark, work)
    for name, batch in [
        ("one", articles[:500]),
        ("one", articles[:500]),
        ("two", articles[400:]),
    ]:
        index.add(make_df(schemas.SEARCHABLE_ARTICLES_SCHEMA, *batch), name)
    articles_df = make_df(schemas.SEARCHABLE_ARTICLES_SCHEMA, *articles)

    def verify_and_count_matches(keyword):
        matches = rows(index.search(keyword, PERIOD, None))
        assert matches == rows(search(articles_df, keyword, PERIOD, None))
        return len(matches)

    keywords = [
        "",
        "c",
        "É",
        "😀a",
        "%\\",
        "aBc",
        "abab",
        "c\na",
        "a😀a",
        ".*é",
        "abbca",
        "nowhere",
    ]
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(verify_and_count_matches, keywords))
    assert counts[0] > MAX_PUSHDOWN_KEYS > counts[-2] > counts[-1] == 0


def test_selective_search_scans_few_rows_beyond_its_candidates(
    spark, work, fixed_plans
):
    description = concat(
        md5(col("id").cast("string")), when(col("id") == 7000, " Zebra").otherwise("")
    )
    articles_df = spark.range(20_000).select(
        col("id").alias("msg_id"), description.alias("description")
    )
    index = ArticleIndex(spark, work)
    index.add(
        articles_df.withColumns(
            {"title": lit("News"), "date_time": lit("2024-05-02T10:00:00Z")}
        ),
        "all",
    )
    matches_df = index.search("zebra", PERIOD, None)
    assert 0 < count_scanned_rows(matches_df) <= 256 and rows(matches_df, "msg_id") == [
        (7000,)
    ]
    assert (
        count_scanned_rows(index.candidates("zebra", PERIOD))
        < index.postings.read().count() / 10
    )


def test_search_with_many_candidates_reads_only_their_row_groups(
    spark, work, either_join, capsys
):
    expected_ids = [msg_id for msg_id in range(20_000) if msg_id % 1280 < 40]
    description = concat(
        md5(col("id").cast("string")),
        when(col("id") % 1280 < 40, " Zebra").otherwise(""),
    )
    articles_df = spark.range(20_000).select(
        col("id").alias("msg_id"), description.alias("description")
    )
    index = ArticleIndex(spark, work)
    index.add(
        articles_df.withColumns(
            {"title": lit("News"), "date_time": lit("2024-05-02T10:00:00Z")}
        ),
        "all",
    )
    matches_df = index.search("zebra", PERIOD, None)
    matches_df.explain("formatted")
    (read_schema,) = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert [
        name
        for name in schemas.column_names(schemas.SEARCHABLE_ARTICLES_SCHEMA)
        if name in read_schema
    ] == ["msg_id"]
    assert len(expected_ids) > MAX_PUSHDOWN_KEYS and rows(matches_df, "msg_id") == [
        (msg_id,) for msg_id in expected_ids
    ]
    (request,) = locate_rows(
        index.articles.read(), index.candidates("zebra", PERIOD)
    ).collect()
    file = CountingFile(opened(request.file)[1])
    assert (
        sum(map(len, read_rows_at(file, np.array(request.places)))) == len(expected_ids)
        and file.n_rows_read == 16 * 128
    )


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 499)) | st.just(set(range(0, 500, 2))), st.integers(1, 40)
)
def test_read_rows_at_returns_requested_rows_and_reads_only_their_row_groups(
    row_indices, row_group_size
):
    buffer = io.BytesIO()
    pq.write_table(
        pa.table({"place": range(500)}), buffer, row_group_size=row_group_size
    )
    file = CountingFile(buffer)
    batches = read_rows_at(file, np.array(sorted(row_indices), np.int64))
    assert [
        row_index for batch in batches for row_index in batch["place"].to_pylist()
    ] == sorted(row_indices)
    row_groups = {row_index // row_group_size for row_index in row_indices}
    assert file.n_rows_read == sum(
        row_index // row_group_size in row_groups for row_index in range(500)
    )


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_fetch_rows_matches_semi_join(spark, work, configure, encoding):
    configure({"spark.sql.parquet.outputTimestampType": encoding})
    source_df = spark.range(0, 150_000, 1, 2).selectExpr(
        "nullif(id % 70000, 0) AS key", "timestamp_seconds(id) AS time"
    )
    source_df.write.parquet(f"{work}/100% odd name")
    stored_df = spark.read.parquet(f"{work}/100% odd name")
    keys_df = source_df.select("key").where("coalesce(key, 0) % 99 = 0")
    assert rows(fetch_rows(stored_df, keys_df)) == rows(
        stored_df.join(keys_df, "key", "left_semi")
    )
    assert ArticleIndex(spark, f"{work}/nothing").search("zebra", PERIOD).isEmpty()


@pytest.fixture
def stored_day(spark, work):
    def make_articles_df(*range_args):
        news_id = md5(col("id").cast("string")).alias("news_id")
        return spark.range(*range_args).select(
            news_id, timestamp_seconds(lit(0)).alias("date_time"), "id"
        )

    table = news_table(spark, work)
    for batch_id in range(4):
        table.append(
            make_articles_df(5000 * batch_id, 5000 * (batch_id + 1)), f"load-{batch_id}"
        )
    return table, make_articles_df


def test_small_batch_lookup_skips_files_using_bloom_filters(
    work, stored_day, fixed_plans
):
    table, make_articles_df = stored_day
    new_df, duplicate_df = (
        table.unseen(make_articles_df(start, start + 1), ["news_id"])
        for start in (-1, 7000)
    )
    assert (count_scanned_rows(new_df), new_df.count()) == (0, 1)
    assert (count_scanned_rows(duplicate_df), duplicate_df.count()) == (5000, 0)
    bloom_size_sql = (
        f"SELECT max(bloom_filter_length) FROM parquet_metadata('{work}/*/*/*.parquet')"
    )
    assert duckdb.sql(bloom_size_sql).fetchall()[0][0] < 20_000


def test_large_batch_lookup_returns_exactly_the_new_rows(stored_day, either_join):
    table, make_articles_df = stored_day
    assert rows(table.unseen(make_articles_df(19_000, 21_000), ["news_id"]), "id") == [
        (n,) for n in range(20_000, 21_000)
    ]
