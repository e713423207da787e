"""Tests for journals, day-partitioned tables, input files, topics and the shared workspace."""

import threading
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    current_timestamp,
    length,
    lit,
    spark_partition_id,
    when,
)

from tests.building import make_df
from tests.comparing import parse_timestamp, rows
from tickmood import schemas, workspace
from tickmood.operators.decoding import decode_article_pages, decode_frames
from tickmood.plans.ingestion import load_corpus, load_price_history
from tickmood.ranges import DayRange
from tickmood.sources import day_table, files, text_files
from tickmood.sources.day_table import DayTable
from tickmood.sources.journal import Journal
from tickmood.sources.tables import forecast_table
from tickmood.sources.topics import (
    KafkaTopic,
    from_broker_records,
    open_topic,
    to_broker_records,
)

ROW_SCHEMA = "key string, day date, n int"
MONDAY = date(2024, 5, 6)
TUESDAY = date(2024, 5, 7)


@pytest.fixture
def table(spark, work):
    table = DayTable(spark, f"{work}/a table", ROW_SCHEMA, col("day"))
    table.append(
        make_df(ROW_SCHEMA, ("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)),
        "first",
    )
    return table


def test_named_writes_are_idempotent(spark, work):
    journal = Journal(spark, work, "n int")
    assert rows(journal.read()) == []
    assert [
        journal.append(make_df("n int", (n,)), name) for n, name in enumerate("aab")
    ] == [True, False, True]
    assert rows(journal.read()) == [(0,), (2,)]
    assert rows(journal.read(before="b")) == [(0,)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, work):
    def write_then_fail(path):
        make_df("n int", (1,)).write.parquet(path)
        raise OSError("lost the cluster")

    journal = Journal(spark, work, "n int")
    with pytest.raises(OSError):
        journal.commit("load", write_then_fail)
    assert journal.append(make_df("n int", (2,)), "load")
    assert rows(journal.read()) == rows(spark.read.parquet(work), "n") == [(2,)]


def test_commit_fails_on_concurrent_write_conflict(spark, work):
    def write_with_conflict(path):
        make_df("n int", (1,)).write.parquet(path)
        Journal(spark, work).append(make_df("n int", (2,)), "other")

    with pytest.raises(RuntimeError, match="another job wrote"):
        Journal(spark, work).commit("slow", write_with_conflict)
    assert rows(Journal(spark, work, "n int").read()) == [(2,)]


def test_journal_can_be_overwritten_from_its_own_rows(spark, work):
    journal = Journal(spark, work, "n int")
    journal.append(make_df("n int", (1,)), "first")
    journal.replace(journal.read().selectExpr("n + 1 as n"))
    assert rows(journal.read()) == [(2,)]
    assert journal.superseded_folders() == [journal.folder(0)]


@pytest.mark.parametrize("name", ["../elsewhere", "a/b", "_hidden", "a b"])
def test_rejects_write_names_that_are_not_path_safe(spark, work, name):
    with pytest.raises(ValueError, match="must start with"):
        Journal(spark, work).append(make_df("n int"), name)


def test_replace_days_preserves_other_partitions_and_deletes_no_files(table, work):
    paths_before = set(Path(work).rglob("*"))
    table.replace_days(make_df(ROW_SCHEMA, ("z", MONDAY, 9)))
    table.append(make_df(ROW_SCHEMA, ("y", MONDAY, 8)), "second")
    assert rows(table.read(), "key") == [("b",), ("c",), ("y",), ("z",)]
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "day=2024-05-06"
    ]
    assert paths_before <= set(Path(work).rglob("*"))


def test_replace_all_clears_partitions_missing_from_input(table):
    table.replace_all(make_df(ROW_SCHEMA, ("z", MONDAY, 9)))
    assert rows(table.read()) == [("z", MONDAY, 9)]


def test_detects_new_keys_and_upserts_rows(table):
    updates_df = make_df(ROW_SCHEMA, ("a", MONDAY, 7), ("c", None, 8), ("d", None, 9))
    assert rows(table.unseen(updates_df, ["key"]), "key") == [("d",)]
    table.upsert(updates_df, ["key"])
    assert rows(table.read(), "key", "n") == [("a", 7), ("b", 2), ("c", 8), ("d", 9)]


def test_range_read_prunes_partitions(table):
    tuesday_df = table.read(DayRange(TUESDAY, TUESDAY))
    assert rows(tuesday_df, "key") == [("b",)]
    assert all("day=2024-05-07" in file for file in tuesday_df.inputFiles())


def test_read_by_target_date_prunes_partitions_for_any_horizon(spark, work):
    target_days = {
        "01-01": "05-08",
        "05-01": "05-08",
        "05-02": "05-09",
        "05-03": None,
        "05-08": "05-15",
        "06-01": "05-08",
    }
    forecast_rows = [
        {"ts": f"2024-{day}", "prediction_time": target and f"2024-{target}"}
        for day, target in target_days.items()
    ]
    table = forecast_table(spark, work)
    day_range = DayRange.parse("2024-05-08", "2024-05-08")
    table.append(make_df(schemas.FORECASTS_SCHEMA, *forecast_rows), "all")
    scanned_days = sorted(
        Path(file).parent.name[-5:]
        for file in table.read(day_range, day_range).inputFiles()
    )
    assert scanned_days == ["01-01", "05-01", "05-08", "06-01"]


def test_plain_parquet_is_readable_as_table_but_rejects_appends(spark, work):
    make_df(ROW_SCHEMA, ("a", MONDAY, 1), ("b", TUESDAY, 2)).write.parquet(
        f"{work}/plain"
    )
    plain_table = DayTable(spark, f"{work}/plain", ROW_SCHEMA, col("day"))
    with pytest.raises(FileExistsError, match="import them first"):
        plain_table.append(make_df(ROW_SCHEMA, ("c", MONDAY, 3)), "more")
    assert rows(plain_table.read(), "key") == [("a",), ("b",)]
    assert rows(plain_table.read_days({"2024-05-07"}), "key") == [("b",)]


def test_file_listing_cost_does_not_grow_with_commit_count(spark, work, monkeypatch):
    listed_paths = []
    loaded_folder_counts = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.extend(matches := original_matching(*args))
        or matches,
    )
    monkeypatch.setattr(
        DayTable,
        "_write",
        lambda table, df, path, _: Path(path, f"day={MONDAY}").mkdir(parents=True),
    )
    monkeypatch.setattr(
        DayTable,
        "_load",
        lambda table, folders: loaded_folder_counts.append(len(folders)),
    )

    def count_paths_listed_for_batch(batch_id):
        listed_paths.clear()
        DayTable(spark, work, ROW_SCHEMA, None).append(None, f"batch-{batch_id}")
        DayTable(spark, work, ROW_SCHEMA, None).read(DayRange(MONDAY, MONDAY))
        return len(listed_paths)

    listing_counts = [count_paths_listed_for_batch(batch_id) for batch_id in range(201)]
    assert (
        listing_counts[200] == listing_counts[2]
        and max(loaded_folder_counts) < 2 * day_table.FOLDERS_PER_MERGE
    )
    assert not DayTable(spark, work, ROW_SCHEMA, None).append(None, "batch-3")


def test_compaction_preserves_rows(table, monkeypatch):
    monkeypatch.setattr(day_table, "FOLDERS_PER_MERGE", 2)
    for n in range(3):
        table.append(make_df(ROW_SCHEMA, ("more", MONDAY, n)), f"more-{n}")
    monday_df = table.read(DayRange(MONDAY, MONDAY))
    assert rows(monday_df, "key", "n") == [
        ("a", 1),
        ("more", 0),
        ("more", 1),
        ("more", 2),
    ]
    assert len(monday_df.inputFiles()) == 1 and table.read().count() == 6


def test_large_price_csv_is_split_across_partitions(spark, work, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    Path(work, "prices.csv").write_text(
        "\n".join(["Date,Close", *(f"2024-05-06,{close}" for close in range(500))])
    )
    history_df = text_files.read_price_csv(spark, f"{work}/prices.csv", "A")
    assert history_df.select(spark_partition_id()).distinct().count() > 5
    assert rows(
        load_price_history(history_df, f"{work}/rejects", "all"),
        "close_price",
        "n_lines",
    ) == [(499, 500)]


def test_corpus_preserves_accents_quotes_and_line_breaks(spark, work):
    # Synthetic corpus file.
    content = 'neutral,"café, ""x"""\r\npositive," a\\b\nc "\r\n,\r\nMixed,#1\r\n'
    Path(work, "corpus.csv").write_bytes(content.encode("latin-1"))
    corpus_df = text_files.number_lines(
        text_files.read_labelled_csv(spark, f"{work}/corpus.csv")
    )
    assert rows(
        load_corpus(corpus_df, f"{work}/rejects", "all"), "line_id", "label", "text"
    ) == [
        (1, 1, 'café, "x"'),
        (2, 2, " a\\b\nc "),
        (3, None, None),
        (4, None, "#1"),
    ]
    assert rows(spark.read.parquet(f"{work}/rejects"), "line_id", "reason") == [
        (3, "bad_label"),
        (4, "bad_label"),
    ]


def test_price_csv_is_read_by_column_name_and_keeps_last_line_per_day(spark, work):
    lines = [
        "Close,Volume,Date",
        "1,5,2024-05-06 00:00:00+07:00",
        "2,5,2024-05-06",
        "x,5,2024-05-07",
        "3,5,soon",
    ]
    Path(work, "prices.csv").write_text("\n".join(lines))
    history_df = text_files.read_price_csv(spark, f"{work}/prices.csv", "A")
    assert rows(load_price_history(history_df, f"{work}/rejects", "all")) == [
        ("A", MONDAY, parse_timestamp("2024-05-06"), 2.0, 2)
    ]
    assert rows(spark.read.parquet(f"{work}/rejects"), "reason") == [
        ("bad_close",),
        ("bad_date",),
    ]
    with pytest.raises(ValueError, match="Symbol"):
        text_files.read_price_csv(spark, f"{work}/prices.csv")


def test_line_order_is_preserved_across_file_splits(
    spark, work, configure, many_partitions
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    Path(work, "training.log").write_text(
        "\n".join(f"line {number}" for number in range(1, 501))
    )
    log_df = text_files.read_run_log(spark, f"{work}/training.log", "A")
    assert rows(log_df) == [(number, "A", f"line {number}") for number in range(1, 501)]


def test_truncated_frame_is_flagged_as_malformed(spark, work):
    # Synthetic landing file with a truncated last line.
    content = (
        '{"frame_id": 1, "received_at": "2024-06-17T10:00:00", "payload": "{}"}\n{"fra'
    )
    Path(work, "frames.json").write_text(content)
    decoded_df = decode_frames(text_files.read_trade_frames(spark, work))
    assert rows(decoded_df, "received_at", "status", "raw") == [
        (None, "malformed", '{"fra'),
        (parse_timestamp("2024-06-17T10:00"), "no_trades", "{}"),
    ]


def test_reads_multiline_json_response(spark, work):
    content = '{\n "articles": [\n  {"title": "Ünï", "source": {"name": "Wire"}}\n ]\n}'
    Path(work, "page.json").write_text(content, "utf-8")
    articles_df = decode_article_pages(text_files.read_article_pages(spark, work))
    assert rows(articles_df, "title", "source", "status") == [("Ünï", "Wire", "ok")]


def test_message_ids_are_unique_and_preserve_per_key_order(
    spark, work, many_partitions
):
    topic = open_topic(spark, work)
    for write_name, numbers in [
        ("one", range(40)),
        ("one", range(40)),
        ("none", []),
        ("two", range(40, 90)),
    ]:
        messages_df = make_df(
            "key string, payload string, n int",
            *(("abc"[n % 3], str(n), n) for n in reversed(numbers)),
        )
        topic.publish(messages_df, write_name, order=["n"])
    received = rows(topic.read(), "msg_id", "key", "payload")
    assert [msg_id for msg_id, _, _ in received] == list(range(90))
    assert [int(payload) for _, key, payload in received if key == "b"] == list(
        range(1, 90, 3)
    )


def test_kafka_url_is_parsed_into_read_and_write_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/bars")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "bars")
    assert topic.read_options.items() >= {
        ("subscribe", "bars"),
        ("startingOffsets", "earliest"),
    }
    assert topic.write_options.items() >= {
        ("topic", "bars"),
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
    }
    with pytest.raises(ValueError, match="kafka://host:9092/topic"):
        open_topic(spark, "kafka://one:9092")


def test_messages_round_trip_through_kafka_record_format():
    messages_df = make_df(
        "key string, payload string, correction boolean",
        ("Ünï", '{"a":"😀"}', True),
        (None, "{}", False),
    )
    producer_df = to_broker_records(
        messages_df.withColumn("day", when(col("correction"), MONDAY)), "load"
    )
    assert rows(producer_df, "key", "value") == [
        (None, b"{}"),
        ("Ünï".encode(), '{"a":"😀"}'.encode()),
    ]
    consumer_df = producer_df.withColumns(
        {
            "offset": length("value"),
            "partition": lit(3),
            "timestamp": current_timestamp(),
        }
    )
    assert [
        row[1:]
        for row in rows(
            from_broker_records(consumer_df),
            "msg_id",
            "key",
            "payload",
            "correction",
            "day",
        )
    ] == [
        (None, "{}", False, None),
        ("Ünï", '{"a":"😀"}', True, MONDAY),
    ]


def make_fake_session(master, shared_folder):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context,
        conf={workspace.SHARED_FOLDER_SETTING: shared_folder},
    )


def test_scratch_path_uses_shared_folder_with_no_local_fallback_on_cluster():
    assert workspace.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "bars"
    ).startswith("hdfs:///shared/bars-")
    assert workspace.get_shared_folder(make_fake_session("local[2]", None)).startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_session("yarn", None))


def test_concurrent_jobs_overlap_inherit_job_group_and_finish_before_error_is_raised(
    spark,
):
    start_barrier = threading.Barrier(2, timeout=30)
    results = []
    spark_context = spark.sparkContext

    def run_failing_job():
        start_barrier.wait()
        raise OSError("lost the table")

    def run_slow_job():
        start_barrier.wait()
        results.append(
            (
                spark.range(3).count(),
                spark_context.getLocalProperty("spark.jobGroup.id"),
            )
        )

    spark_context.setLocalProperty("spark.jobGroup.id", "a-stream")
    try:
        with pytest.raises(OSError, match="lost the table"):
            workspace.run_concurrently(spark, run_failing_job, run_slow_job)
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(3, "a-stream")]


def test_config_override_is_reverted_and_respects_user_setting(spark, configure):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_value = spark.conf.get(config_key)
    with workspace.override_setting_if_unset(spark, config_key, "1k"):
        assert spark.conf.get(config_key) == "1k"
    assert spark.conf.get(config_key) == original_value
    configure({config_key: "8m"})
    with workspace.override_setting_if_unset(spark, config_key, "1k"):
        assert spark.conf.get(config_key) == "8m"


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.tickmood.example"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(
            workspace.override_setting_if_unset(spark, config_key, "on")
        )
    first.close()
    assert spark.conf.get(config_key, None) == "on"
    second.close()
    assert spark.conf.get(config_key, None) is None
