"""Tests that table maintenance jobs are idempotent and independent of how their input is batched."""

import json
from datetime import date

from tests.building import make_df
from tests.comparing import assert_results_equal, rows
from tickmood import schemas
from tickmood.operators.bars import trade_bars
from tickmood.plans import ingestion, maintenance
from tickmood.queries.defaults import deploy
from tickmood.sources.tables import (
    bar_table,
    forecast_table,
    load_table,
    news_table,
    story_table,
    trade_table,
)


def trades(*trades):
    return make_df(
        schemas.TRADES_SCHEMA,
        *((seq, "A", time, time, price, 1.0) for seq, time, price in trades),
    )


def test_late_load_updates_volume_without_overwriting_later_price(spark, work):
    maintenance.merge_trade_load(
        trades((1, "2024-05-01T10:30", 5.0), (2, "2024-05-02T10:30", 6.0)), work, "one"
    )
    for _attempt in range(2):
        maintenance.merge_trade_load(trades((3, "2024-05-01T10:10", 9.0)), work, "two")
    table = bar_table(spark, work)
    assert rows(table.read(), "trade_date", "price", "volume", "n_loads") == [
        (date(2024, 5, 1), 5.0, 2.0, 2),
        (date(2024, 5, 2), 6.0, 1.0, 1),
    ]
    assert len(table.superseded_folders()) == 1


def test_load_trades_preserves_order_at_max_frame_id_without_caching(
    spark, work, monkeypatch
):
    payload = json.dumps(
        {"data": [{"s": "A", "p": 9, "v": 1}, {"p": 5}, {"s": "A", "p": 1, "v": 1}]}
    )
    frames_df = make_df(
        schemas.TRADE_FRAMES_SCHEMA,
        (2**63 - 1, "2024-05-01T10:30", payload),
        (1, "2024-05-01", "ping"),
    )
    monkeypatch.setattr(type(frames_df), "persist", None)
    for _attempt in range(2):
        ingestion.load_trades(frames_df, f"{work}/trades", f"{work}/rejects", "all")
    assert rows(
        trade_bars(trade_table(spark, f"{work}/trades").read()), "price", "n_trades"
    ) == [(1, 2)]
    rejects_df = spark.read.parquet(f"{work}/rejects")
    assert rows(rejects_df, "reason", "raw") == [
        ("bad_trade", '{"p":5}'),
        ("malformed", "ping"),
    ]


def test_backfill_overwrites_only_backfilled_days(spark, work):
    table = forecast_table(spark, f"{work}/forecasts")
    serving = deploy(spark, f"{work}/registry", "last").serving()
    table.append(
        make_df(
            schemas.FORECASTS_SCHEMA,
            *({"ts": f"2024-05-0{day}", "price": -1.0} for day in (1, 2)),
        ),
        "old",
    )
    bars_df = trade_bars(
        trades(*((hour, f"2024-05-02T0{hour}:30", float(hour)) for hour in range(8)))
    )
    for _attempt in range(2):
        maintenance.backfill(bars_df, serving, f"{work}/forecasts")
        assert rows(table.read(), "predicted_price", "price") == [
            (None, -1.0),
            (6.0, 6.0),
            (7.0, 7.0),
        ]


def test_archive_restore_is_idempotent_even_with_new_write_name(spark, work):
    stored_rows = [
        (1, "A", "2024-05-01", 0),
        (2, "A", "2024-05-01", 1),
        (3, "A", "2024-05-02", 2),
        (4, "A", None, 3),
    ]
    table = forecast_table(spark, f"{work}/forecasts")
    table.append(
        make_df(
            schemas.FORECASTS_SCHEMA, *((*row, None, None, None) for row in stored_rows)
        ),
        "store",
    )
    archive_lines = [
        json.dumps({"symbol": "A", "timestamp": f"2024-05-0{day}T00:00:00", "price": 1})
        for day in (1, 2, 3)
    ]
    for name, lines in {
        "first": [*archive_lines, "{"],
        "again": archive_lines,
        "nothing": [],
    }.items():
        archive_df = make_df(schemas.ARCHIVE_LINES_SCHEMA, *enumerate(lines))
        maintenance.restore_from_archive(
            archive_df, f"{work}/forecasts", f"{work}/rejects", name
        )
        merged_rows = [
            row[1:] for row in rows(table.read(), "ts", "price", "origin", "differs")
        ]
        assert merged_rows == [
            (1.0, "both", False),
            (2.0, "both", True),
            (1.0, "archive", False),
        ]
    assert rows(spark.read.parquet(f"{work}/rejects/rows"), "row_id") == [(4,)]
    assert rows(spark.read.parquet(f"{work}/rejects/lines"), "raw") == [("{",)]


def test_overlapping_out_of_order_loads_count_each_page_once(spark, work):
    def make_page(page_id):
        story = {
            "source": {"name": "Wire"},
            "title": "A",
            "publishedAt": "2024-05-01T10:00:00Z",
        }
        articles = [
            story,
            {**story, "description": f"edit {page_id}"},
            {"title": "anonymous"},
        ]
        return page_id, f"2024-05-0{page_id}", json.dumps({"articles": articles})

    for name, page_ids in {"late": [2, 3], "early": [1, 2]}.items():
        ingestion.merge_stories(
            make_df(schemas.ARTICLE_PAGES_SCHEMA, *map(make_page, page_ids)),
            work,
            f"{work}/rejects",
            name,
        )
    assert rows(
        story_table(spark, f"{work}/stories").read(), "description", "n_pages"
    ) == [("edit 3", 3)]
    assert set(rows(spark.read.parquet(f"{work}/rejects"), "reason")) == {
        ("no_identity",)
    }


def test_in_place_compaction_is_idempotent(spark, work, data_dirs):
    table = news_table(spark, work)
    columns = schemas.column_names(schemas.NEWS_SCHEMA)
    maintenance.compact_news(
        load_table(spark, data_dirs["awkward"], "news_store"), work
    )
    compacted_df = table.read()
    maintenance.compact_news(compacted_df, work)
    assert_results_equal(table.read().select(*columns), compacted_df.select(*columns))


def test_rescoring_writes_only_when_label_or_probability_changes(spark, work):
    common_fields = {
        "date_time": "2024-05-01",
        "sentiment": "Neutral",
        "move_probability": 0.0,
    }
    articles = [
        {"news_id": "1", "msg_id": 1, "raw_sentiment": "Neutral", **common_fields},
        {"news_id": "foreign", **common_fields},
    ]
    table = news_table(spark, work)
    table.append(make_df(schemas.NEWS_TABLE_SCHEMA, *articles), "live")
    rising_forecasts_df = make_df(
        schemas.FORECASTS_SCHEMA,
        *((n, "A", f"2024-05-0{n}", None, None, n * 1e4, None) for n in (1, 2)),
    )
    for _attempt in range(2):
        maintenance.rescore_news(rising_forecasts_df, work, "A")
        assert rows(table.read(), "news_id", "sentiment") == [
            ("1", "Positive"),
            ("foreign", "Neutral"),
        ]
        assert table.journal.n_writes() == 2
