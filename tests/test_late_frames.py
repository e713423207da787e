"""Tests for late and corrected bars: stateful logic versus full recomputation, and end-to-end failure recovery."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql.functions import col, lit

from tests.building import make_df
from tests.comparing import assert_results_equal, rows
from tickmood import schemas
from tickmood.commands.cli import main
from tickmood.commands.streams import refresh_dashboard
from tickmood.operators.bars import trade_bars
from tickmood.operators.decoding import accepted, decode_frames
from tickmood.operators.overview import overview
from tickmood.operators.series import archive_series
from tickmood.plans.maintenance import backfill
from tickmood.queries.bars import read_bar_forecasts
from tickmood.queries.defaults import OVERVIEW_DAYS, deploy
from tickmood.sources.day_table import DayTable
from tickmood.sources.tables import forecast_table, news_table, overview_table
from tickmood.sources.text_files import read_lines, read_trade_frames
from tickmood.sources.topics import open_topic
from tickmood.streaming.combining import get_last_rows_per_key
from tickmood.streaming.price_state import _BarHistory
from tickmood.streaming.runner import read_state_variable


class FakeState(dict):
    """In-memory ValueState or MapState for a single grouping key that counts map lookups."""

    n_lookups = 0

    def get(self):
        return super().get(())

    def update(self, value):
        self[()] = value

    def getValue(self, key):
        self.n_lookups += 1
        return self[key]

    updateValue = dict.__setitem__
    removeKey = dict.__delitem__


def make_bar_history(initial_prices=(), repair_days=None):
    """Return a function mapping a batch of (day, hour, id, price) to its changed windows, and the per-day state."""
    history = _BarHistory(repair_days)
    day_state = FakeState()
    history.init(
        SimpleNamespace(
            getValueState=lambda *_: FakeState(), getMapState=lambda *_: day_state
        )
    )
    if initial_prices:
        history.handleInitialState(("A",), Row(prices=initial_prices), None)

    def process_batch(batch):
        bars = (
            Row(trade_date=day, bar_time=hour, row_id=row_id, price=price, volume=1)
            for day, hour, row_id, price in batch
        )
        return {
            (row.trade_date, row.bar_time): row
            for row in history.handleInputRows(("A",), bars, None)
        }

    return process_batch, day_state


BAR = st.tuples(
    st.sampled_from([0, 1, 2, 3, 40, 41, 900]), st.integers(0, 7), st.integers(0, 2)
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(BAR, min_size=1, max_size=25), max_size=8),
    st.lists(st.integers(3, 9), max_size=7),
)
def test_emits_only_changed_windows_and_matches_full_recomputation(
    batches, initial_prices
):
    (process_batch, _), prices, stored = make_bar_history(initial_prices), {}, {}
    for batch_id, batch in enumerate(batches):
        previous_prices, prices = prices, prices | {
            (day, hour): price for day, hour, price in batch
        }
        messages = [
            (day, hour, 100 * batch_id + index, price)
            for index, (day, hour, price) in enumerate(batch)
        ]
        series = [(None, price) for price in initial_prices] + sorted(prices.items())
        windows = {
            series[end - 1][0]: series[end - 7 : end]
            for end in range(max(7, len(initial_prices) + 1), len(series) + 1)
        }
        changed_keys = {
            key for key in prices if previous_prices.get(key) != prices[key]
        }
        emitted = process_batch(reversed(messages))
        assert set(emitted) == {
            key for key, window in windows.items() if changed_keys & dict(window).keys()
        }
        assert all(
            row.is_repair == (key in previous_prices) for key, row in emitted.items()
        )
        stored |= {key: row.prices for key, row in emitted.items()}
        assert stored == {
            key: [price for _, price in window] for key, window in windows.items()
        }
        assert process_batch(messages) == {}


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BAR, min_size=1, max_size=25), max_size=8), st.integers(1, 4))
def test_bounded_state_matches_unbounded_state_without_rejected_bars(
    batches, repair_days
):
    (process_bounded, bounded_state), (process_unbounded, unbounded_state) = (
        make_bar_history([7, 8], repair_days),
        make_bar_history([7, 8]),
    )
    for batch_id, batch in enumerate(batches):
        messages = [
            (day, hour, 100 * batch_id + index, price)
            for index, (day, hour, price) in enumerate(batch)
        ]
        (last_evicted_day,) = max(sorted(unbounded_state)[:-repair_days], default=(-1,))
        emitted, expected = process_bounded(messages), process_unbounded(
            [message for message in messages if message[0] > last_evicted_day]
        )
        rejected_ids = {
            (day, hour): row_id
            for day, hour, row_id, _ in messages
            if day <= last_evicted_day
        }
        assert {
            key: row for key, row in emitted.items() if row.refused_id is None
        } == expected
        assert {
            key: row.refused_id for key, row in emitted.items() if key not in expected
        } == rejected_ids
        assert sorted(bounded_state) == sorted(unbounded_state)[-repair_days:]


def test_settled_days_are_evicted_from_state_and_their_corrections_rejected(
    spark, work
):
    topic = open_topic(spark, f"{work}/bars")
    path_options = "bars registry archive forecasts rejects progress".split()
    deploy(spark, f"{work}/registry", "trend")

    def publish_and_run(first_id, *bars):
        """Publish synthetic bars, given as (day of May, price) pairs, and run the forecast stream."""
        timestamps = [f"2024-05-{day:02}T09:04:00Z" for day, _ in bars]
        payloads = [
            {"symbol": "A", "price": bar[1], "volume": 1, "@timestamp": ts}
            for bar, ts in zip(bars, timestamps)
        ]
        messages = [
            {"msg_id": n, "payload": json.dumps(payload)}
            for n, payload in enumerate(payloads, first_id)
        ]
        topic.publish(
            make_df(schemas.MESSAGES_SCHEMA, *messages).withColumn("key", lit("A")),
            f"from-{first_id}",
            ["msg_id"],
        )
        path_args = [f"--{option}={work}/{option}" for option in path_options]
        assert (
            main(["stream-forecasts", *path_args, "--repair", "--repair-days=2"], spark)
            == 0
        )

    publish_and_run(0, *((day, day) for day in range(1, 10)))
    publish_and_run(9, (7, 70), (8, 80), (10, 10))
    stored_df = forecast_table(spark, f"{work}/forecasts").read()
    assert sorted(rows(stored_df, "price", "predicted_price")) == [
        (7, 8),
        (9, 2 * 9 - 80),
        (10, 11),
        (80, 2 * 80 - 7),
    ]
    assert rows(spark.read.parquet(f"{work}/rejects"), "row_id", "price", "reason") == [
        (9, 70, "settled")
    ]
    assert read_state_variable(spark, f"{work}/progress", "days").count() == 2


def test_correction_reads_only_adjacent_days_and_stale_message_is_ignored():
    process_batch, day_state = make_bar_history()
    process_batch(
        [(day, hour, 5, 1) for day in range(0, 3000, 3) for hour in range(24)]
    )
    assert len(process_batch([(1500, 23, 6, 2)])) == 7 and day_state.n_lookups == 3
    assert process_batch([(1500, 23, 5, 1)]) == {}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "a\0b", "é"]), st.none() | st.integers(0, 9))
    ),
    st.integers(1, 3),
)
def test_combining_keeps_last_rows_and_total_per_key(input_rows, count):
    schema = pa.schema({"key": pa.string(), "order": pa.int64(), "n": pa.int64()})
    table = pa.Table.from_pylist(
        [{"key": key, "order": order, "n": 1} for key, order in input_rows], schema
    )
    expected = []
    for key, total in sorted(Counter(key for key, _ in input_rows).items()):
        orders = sorted(
            (order for row_key, order in input_rows if row_key == key),
            key=lambda n: (n is not None, n),
        )
        expected += [(key, order, total) for order in orders[-count:]]
    assert (
        rows(get_last_rows_per_key(table, ["key"], ["order"], count, summed=["n"]))
        == expected
    )


def test_late_frames_repair_dashboard_despite_failures_and_rewrite_only_affected_days(
    spark, work, monkeypatch
):
    registry = deploy(spark, f"{work}/registry")
    output_dir = f"{work}/live"
    forecasts = forecast_table(spark, f"{output_dir}/forecasts")

    def write_frames(name, *hours):
        """Write synthetic frames with one trade at each hour offset from the start of May 1."""
        Path(work, "frames").mkdir(exist_ok=True)
        with Path(work, "frames", f"{name}.json").open("w") as file:
            for hour in hours:
                payload = json.dumps({"data": [{"s": "A", "p": hour**2, "v": 1}]})
                received_at = (
                    f"{(datetime(2024, 5, 1) + timedelta(hours=hour)).isoformat()}Z"
                )
                print(
                    json.dumps(
                        {
                            "frame_id": int(100 * hour),
                            "received_at": received_at,
                            "payload": payload,
                        }
                    ),
                    file=file,
                )

    def refresh():
        refresh_dashboard(
            spark, f"{work}/frames", registry.path, output_dir, f"{work}/progress"
        )

    def refresh_with_failure(table_name, write_name):
        def failing_append(table, df, name, append=DayTable.append):
            if (
                table.journal.path.endswith(table_name)
                and write_name in name
                and not table.journal.has(name)
            ):
                raise OSError("lost the cluster")
            return append(table, df, name)

        with monkeypatch.context() as patch, pytest.raises(
            (OSError, StreamingQueryException), match="lost the"
        ):
            patch.setattr(DayTable, "append", failing_append)
            refresh()

    def read_archive_lines():
        return [
            line
            for part in sorted(Path(output_dir).glob("archive/write=*/part-*"))
            for line in part.open()
        ]

    write_frames("punctual", *(hour + 0.5 for hour in range(80) if hour != 30))
    refresh()
    initial_lines = read_archive_lines()
    initial_versions = forecasts.day_versions()

    # Late trades for a missing bar, a closed bar, and the bar that was flushed while still open.
    write_frames("late", 30.5, 40.75, 79.75)
    refresh_with_failure("bars", "flush")
    refresh_with_failure("forecasts", "")
    refresh()

    trades_df = accepted(
        decode_frames(read_trade_frames(spark, f"{work}/frames"))
    ).withColumn("seq", col("frame_id"))
    backfill(trade_bars(trades_df), registry.serving(), f"{work}/in-order")
    assert_results_equal(
        read_bar_forecasts(spark, f"{output_dir}/forecasts"),
        read_bar_forecasts(spark, f"{work}/in-order"),
    )
    in_order_df = forecast_table(spark, f"{work}/in-order").read()
    expected_overview_df = overview(
        news_table(spark, f"{work}/no-news").read(), in_order_df, OVERVIEW_DAYS
    )
    assert_results_equal(
        overview_table(spark, f"{output_dir}/overview").read(), expected_overview_df
    )
    assert (
        read_archive_lines()[: len(initial_lines)] == initial_lines
        and len(read_archive_lines()) == len(initial_lines) + 7 + 7 + 1
    )
    closing_prices = rows(
        archive_series(read_lines(spark, f"{output_dir}/archive")), "day", "price"
    )
    assert closing_prices == rows(
        expected_overview_df.where("actual_price IS NOT NULL"), "day", "actual_price"
    )
    rewritten_days = {
        day
        for day, version in forecasts.day_versions().items()
        if version != initial_versions[day]
    }
    assert rewritten_days == {"2024-05-02", "2024-05-04"}
