"""End-to-end CLI tests in which each job reads the output of the previous one."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    FIRST_DAY,
    make_arrow_table,
    make_bar_message,
    make_df,
    make_wave_prices,
)
from tests.comparing import rows
from tickmood import schemas
from tickmood.commands import cli
from tickmood.sources import tables
from tickmood.sources.archive import read_archive
from tickmood.sources.text_files import read_price_csv
from tickmood.sources.topics import open_topic


@pytest.fixture
def run(spark, work):
    """Return a CLI runner that expands ``@`` to the test directory and asserts the exit status."""

    def run_command(command_line, status=0):
        assert (
            cli.main(
                [arg.replace("@", f"{work}/") for arg in command_line.split()], spark
            )
            == status
        )

    return run_command


def write(work, name, lines, encoding="utf-8"):
    Path(work, name).parent.mkdir(exist_ok=True)
    Path(work, name).write_text("\n".join(lines), encoding)


@pytest.fixture
def landed(work):
    """Write synthetic landing data: two days of trades with steeply rising prices and one search response."""
    times = [datetime(2024, 5, 1, 0, 30) + timedelta(hours=hour) for hour in range(40)]
    payloads = [
        json.dumps({"data": [{"s": "A", "p": 1000 * hour, "v": 1}]})
        for hour in range(40)
    ]
    frames = [
        {
            "frame_id": n,
            "received_at": f"{times[n].isoformat()}Z",
            "payload": payloads[n],
        }
        for n in range(40)
    ]
    write(work, "frames/feed.json", map(json.dumps, frames))
    story = {
        "source": {"name": "Wire"},
        "title": "A",
        "description": "flat",
        "publishedAt": "2024-05-01T10:00:00Z",
    }
    write(work, "pages/response.json", [json.dumps({"articles": [story, story]})])


def test_pipeline_from_raw_feeds_to_dashboard(
    spark, work, run, landed, data_dirs, capsys
):
    table_args = "--news @news --forecasts @forecasts"
    date_args = "--start 2024-05-01 --end 2024-05-09"
    run(
        "stream-feed-bars --frames @frames --topic @bar-topic --bars @bars --rejects @r0 --progress @p1"
    )
    run("end-feed-bars --topic @bar-topic --bars @bars --progress @p1")
    run("deploy-weights --registry @registry --model last")
    run(
        "stream-forecasts --bars @bar-topic --registry @registry --archive @archive --forecasts @forecasts"
        " --rejects @r1 --progress @p2 --start-day 2024-05-01 --repair"
    )
    run("collect-articles --pages @pages --topic @news-topic --rejects @r2")
    run(
        f"stream-news --topic @news-topic --sentiment-model {data_dirs['awkward']}/lexicon.parquet {table_args}"
        " --symbol A --rejects @r3 --progress @p3"
    )
    run(f"market-overview {table_args} {date_args} --save-to @chart")
    chart_rows = rows(spark.read.schema(schemas.OVERVIEW_SCHEMA).json(f"{work}/chart"))
    assert [(row[1].day, *row[2:6]) for row in chart_rows] == [
        (1, 22_000, None, 17, 2),
        (2, 39_000, None, 17, 0),
        (8, None, 22_000, None, 0),
        (9, None, 39_000, None, 0),
    ]
    run(f"stream-overview {table_args} --output @overview --progress @p4 --every 0")
    assert rows(tables.overview_table(spark, f"{work}/overview").read()) == chart_rows

    run("compact-news --news @news --output @news")
    run(f"rescore-news {table_args} --symbol A {date_args} --highest 1e12")
    assert rows(
        tables.news_table(spark, f"{work}/news").read(), "sentiment", "copies"
    ) == [("Neutral", 2)]
    run("restore --archive @archive --forecasts @forecasts --rejects @r4 --load first")
    assert set(
        rows(
            tables.forecast_table(spark, f"{work}/forecasts").read(),
            "origin",
            "differs",
        )
    ) == {("both", False)}
    reports = {
        "daily-report": "prediction|",
        "snapshot-report": "snapshot",
        "dashboard-cards": "34 BTC",
    }
    for report, expected_text in reports.items():
        run(f"{report} {table_args} {date_args}")
        assert expected_text in capsys.readouterr().out
    run(f"intraday-report {table_args} --start 2024-05-02T16:04 --end 2024-05-02T16:04")
    assert "39000.0" in capsys.readouterr().out
    run(
        f"search-articles --articles @news --keyword FLAT {date_args} --top 5 --save-to @found"
    )
    assert rows(spark.read.json(f"{work}/found"), "title", "in_description") == [
        ("A", True)
    ]
    run(f"report-document {table_args} --symbol A {date_args} --output @document")
    (document_path,) = Path(work, "document").glob("part-*")
    assert json.loads(document_path.read_text("utf-8"))["sentiments"] == [
        {"key": "Neutral", "doc_count": 1}
    ]


def test_batch_and_streaming_forecasts_match_for_loaded_trades(
    spark, work, run, landed
):
    run("load-trades --frames @frames --trades @trades --rejects @r1")
    run("deploy-weights --registry @registry")
    run("backfill --trades @trades --registry @registry --forecasts @batch")
    run("stream-trade-bars --trades @trades --bars @bars --rejects @r2 --progress @p1")
    run("end-trade-bars --bars @bars --progress @p1")
    run(
        "stream-forecasts --bars @bars --from-table --registry @registry --archive @archive --forecasts @live"
        " --rejects @r3 --progress @p2"
    )
    batch_rows, stream_rows = (
        rows(tables.forecast_table(spark, f"{work}/{name}").read())
        for name in ("batch", "live")
    )
    assert len(batch_rows) == 34 and batch_rows == stream_rows
    stale_table = tables.forecast_table(spark, f"{work}/live")
    stale_table.replace_days(stale_table.read().drop("predicted_price"))
    run("backfill-from-bars --bars @bars --registry @registry --forecasts @live")
    assert rows(stale_table.read()) == batch_rows


def test_loaded_trades_are_merged_into_bars_and_exported_as_closes(
    spark, work, run, landed
):
    run("load-trades --frames @frames --trades @trades --rejects @rejects")
    run("merge-trades --trades @trades --bars @bars")
    assert tables.bar_table(spark, f"{work}/bars").read().count() == 40
    run("export-closes --trades @trades --output @closes")
    closes = rows(
        read_price_csv(spark, f"{work}/closes"), "symbol", "date_text", "close_price"
    )
    assert closes == [("A", "2024-05-01", 23_000), ("A", "2024-05-02", 39_000)]


def test_incremental_loads_do_not_duplicate_rows(spark, work, run):
    for load_id in (1, 2):
        payload = json.dumps({"data": [{"s": "A", "p": load_id, "v": 1}]})
        frame = {
            "frame_id": load_id,
            "received_at": "2024-05-01T10:30:00Z",
            "payload": payload,
        }
        write(work, f"frames/{load_id}.json", [json.dumps(frame)])
        run("load-trades --frames @frames --trades @trades --rejects @r1")
        run("merge-trades --trades @trades --bars @bars")
        write(
            work, f"pages/{load_id}.json", [json.dumps({"articles": [{"title": "A"}]})]
        )
        run("collect-articles --pages @pages --topic @topic --rejects @r2")
        pq.write_table(
            make_arrow_table(
                schemas.FORECASTS_SCHEMA, [{"ts": "2024-05-01", "price": load_id}]
            ),
            f"{work}/{load_id}.parquet",
        )
        run(
            f"import-table --kind forecasts --plain @{load_id}.parquet --table @forecasts --load {load_id}"
        )
        run("export-archive --forecasts @forecasts --archive @archive")
        run("export-archive --forecasts @1.parquet --archive @from-plain")
        messages_df = make_df(
            f"{schemas.MESSAGES_SCHEMA}, key string",
            (*make_bar_message(load_id, "A", load_id), "A"),
        )
        open_topic(spark, f"{work}/bar-topic").publish(messages_df, str(load_id))
        run("validate-bars --topic @bar-topic --bars @valid --rejects @r3")
    assert rows(spark.read.parquet(f"{work}/valid"), "price") == [(1,), (2,)]
    assert rows(
        tables.bar_table(spark, f"{work}/bars").read(), "price", "n_trades"
    ) == [(2, 2)]
    assert spark.read.parquet(f"{work}/topic").count() == 2
    assert rows(read_archive(spark, f"{work}/from-plain"), "price") == [(1,)]

    forecast_table = tables.forecast_table(spark, f"{work}/forecasts")
    forecast_table.replace_days(forecast_table.read().replace(2.0, 3.0, "price"))
    run("export-archive --forecasts @forecasts --archive @archive")
    assert rows(read_archive(spark, f"{work}/archive"), "price") == [(1,), (2,), (3,)]


def test_serve_feed_filters_to_requested_symbols(spark, work, run, landed):
    excluded_frame = {
        "frame_id": 99,
        "received_at": "2024-05-01T10:30:00Z",
        "payload": '{"data":[{"s":"B","p":1,"v":1}]}',
    }
    write(work, "frames/other.json", [json.dumps(excluded_frame)])
    run("deploy-weights --registry @registry")
    run(
        "serve-feed --frames @frames --symbols A C --registry @registry --output @served --progress @progress"
    )
    assert set(rows(spark.read.parquet(f"{work}/served/topic"), "key")) == {("A",)}
    assert tables.forecast_table(spark, f"{work}/served/forecasts").read().count() == 33


def test_story_fetched_twice_is_deduplicated(spark, work, run, landed):
    run("merge-stories --pages @pages --stories @merged --rejects @r1 --load first")
    assert rows(
        tables.story_table(spark, f"{work}/merged/stories").read(), "title", "n_pages"
    ) == [("A", 1)]
    run("collect-articles --pages @pages --topic @topic --rejects @r2")
    run("stream-new-articles --topic @topic --articles @articles --progress @progress")
    assert rows(
        tables.article_table(spark, f"{work}/articles").read(), "msg_id", "title"
    ) == [(0, "A")]
    run("index-articles --articles @topic --index @index")
    run(
        "search-index --index @index --keyword LAT --start 2024-05-01 --end 2024-05-01 --save-to @found"
    )
    assert rows(spark.read.json(f"{work}/found"), "msg_id", "in_description") == [
        (0, True),
        (1, True),
    ]


def test_pipeline_from_price_csv_to_promoted_model(work, run, capsys):
    write(
        work,
        "prices.csv",
        [
            "Date,Close",
            *(
                f"{FIRST_DAY + timedelta(n)},{p}"
                for n, p in enumerate(make_wave_prices(100))
            ),
        ],
    )
    write(
        work,
        "training.log",
        ["Date: 2024-04-27, Model: old/a.model, Scaler: old/a.scaler, RMSE: 66.7"],
    )
    run("import-log --log @training.log --symbol A --registry @registry --load old")
    run("current-model --registry @registry --symbol A", status=1)
    assert "no model has been promoted" in capsys.readouterr().err
    run(
        "train-price --history @prices.csv --symbol A --registry @registry --run-date 2024-05-20"
    )
    run("promote --registry @registry")
    run("current-model --registry @registry --symbol A")
    assert capsys.readouterr().out.endswith("models/first-2024-05-20/model#A\n")


def test_pipeline_from_corpus_csv_to_labelled_articles(
    spark, work, run, landed, data_dirs, capsys
):
    write(
        work,
        "corpus.csv",
        ["negative,Café falls", 'neutral,"flat, café"', "positive,gains"] * 20,
        "latin-1",
    )
    run(
        f"train-sentiment --corpus @corpus.csv --lexicon {data_dirs['awkward']}/lexicon.parquet --output @trained"
    )
    assert "macro F1 1.0" in capsys.readouterr().out
    run("collect-articles --pages @pages --topic @topic --rejects @rejects")
    run("label-articles --articles @topic --sentiment-model @trained --save-to @labels")
    assert (
        rows(spark.read.json(f"{work}/labels"), "raw_sentiment") == [("Neutral",)] * 2
    )


def test_report_fails_with_clear_error_on_reversed_range(run, capsys):
    run(
        "daily-report --news @news --forecasts @forecasts --start 2024-05-09 --end 2024-05-01",
        status=1,
    )
    assert "the range is reversed" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.get_commands())
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out
