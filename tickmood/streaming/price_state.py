"""Per-symbol state for the forecast streams. Each micro-batch accesses state only for the symbols it contains."""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    datediff,
    element_at,
    isnull,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tickmood.functions.times import to_local_date
from tickmood.operators.bars import BAR_KEY
from tickmood.operators.decoding import OK
from tickmood.operators.series import WINDOW_SIZE
from tickmood.operators.windows import get_latest_prices
from tickmood.streaming.combining import get_last_rows_per_key, map_arrow_batches
from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)

_STATE_SCHEMA = "last_id long, prices array<double>"
_WINDOWS_SCHEMA = (
    "symbol string, trade_date int, bar_time long, volume double, prices array<double>, is_repair boolean, "
    "refused_id long"
)


class _RecentPricesProcessor(StatefulProcessor):
    """Tracks each symbol's latest row ID and prices, and emits their values from before the current batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._held = handle.getValueState("recent", _STATE_SCHEMA)

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        self._held.update((None, initialState.prices))

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        (last_id, prices), latest_bars = self._held.get() or (None, []), []
        for row in rows:
            if last_id is None or row.row_id > last_id:
                latest_bars = sorted({*latest_bars, (row.row_id, row.price)})[
                    -WINDOW_SIZE:
                ]
        if latest_bars:
            self._held.update(
                (
                    latest_bars[-1][0],
                    [*prices, *(price for _, price in latest_bars)][-WINDOW_SIZE:],
                )
            )
        yield Row(symbol=key[0], last_id=last_id, prices=list(prices))


class _BarHistory(StatefulProcessor):
    """Stores each symbol's bars by day, so finding neighboring bars takes only a few lookups regardless of gaps.

    Days older than the symbol's latest ``repair_days`` days are settled: their bars are evicted from state, and only
    the trailing prices are retained to seed the sliding window (the ``primer`` field).
    """

    def __init__(self, repair_days: int | None = None):
        self._repair_days = repair_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._row = Row(*BAR_KEY, "volume", "prices", "is_repair", "refused_id")
        self._calendar = handle.getValueState(
            "calendar", "primer array<double>, days array<int>, last_settled int"
        )
        bars_schema = "bars array<struct<bar_time long, row_id long, price double, volume double>>"
        self._days = handle.getMapState("days", "trade_date int", bars_schema)

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        self._calendar.update((initialState.prices, [], None))

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        accepted, rejected = {}, {}
        seed_prices, days, last_settled = self._calendar.get() or ([], [], None)
        for row in rows:
            bar_key = row.trade_date, row.bar_time
            target = (
                accepted
                if last_settled is None or row.trade_date > last_settled
                else rejected
            )
            target[bar_key] = max(
                target.get(bar_key, ()), (row.row_id, row.price, row.volume)
            )
        for bar_key, (row_id, price, volume) in rejected.items():
            yield self._row(key[0], *bar_key, volume, [price], False, row_id)

        batch_days = {day for day, _ in accepted}
        stored = self._bars_around(batch_days, days)
        bars = stored | {
            bar_key: max(bar, stored.get(bar_key, ()))
            for bar_key, bar in accepted.items()
        }
        sorted_keys = sorted(bars)
        self._save(
            (bar_key, bars[bar_key])
            for bar_key in sorted_keys
            if bar_key[0] in batch_days
        )
        if not batch_days.issubset(days):
            self._settle(
                list(seed_prices), sorted(batch_days.union(days)), last_settled
            )

        window, windows_to_emit = list(seed_prices), 0
        for bar_key in sorted_keys:
            _, price, volume = bars[bar_key]
            window = [*window, price][-WINDOW_SIZE:]
            windows_to_emit = (
                windows_to_emit - 1
                if stored.get(bar_key, ())[1:] == (price, volume)
                else WINDOW_SIZE
            )
            if windows_to_emit > 0 and len(window) == WINDOW_SIZE:
                yield self._row(
                    key[0], *bar_key, volume, window, bar_key in stored, None
                )

    def _settle(
        self, seed_prices: list[float], days: list[int], last_settled: int | None
    ) -> None:
        """Evict days beyond the retention limit and update the calendar state.

        Only days with bars count toward the limit, so a bar dated far in the future uses just one day of retention.
        """
        settled_days = days[: -self._repair_days] if self._repair_days else []
        for day in settled_days:
            (bars,) = self._days.getValue((day,))
            seed_prices = [*seed_prices, *(price for _, _, price, _ in bars)][
                -WINDOW_SIZE:
            ]
            self._days.removeKey((day,))
        self._calendar.update(
            (
                seed_prices,
                days[len(settled_days) :],
                max(settled_days, default=last_settled),
            )
        )

    def _bars_around(self, batch_days: set[int], days: list[int]) -> dict[tuple, tuple]:
        """Load the stored bars for ``batch_days`` and enough neighboring days to fill every overlapping window."""
        bars_by_day = {}

        def load_day(day: int) -> int:
            if day not in bars_by_day:
                (bars_by_day[day],) = self._days.getValue((day,))
            return len(bars_by_day[day])

        for day in batch_days:
            left = bisect.bisect_left(days, day)
            right = bisect.bisect_right(days, day)
            for scan_range in (
                range(left, right),
                reversed(range(left)),
                range(right, len(days)),
            ):
                n_bars = 0
                for index in scan_range:
                    if (n_bars := n_bars + load_day(days[index])) >= WINDOW_SIZE - 1:
                        break
        return {
            (day, bar_time): tuple(bar)
            for day, bars in bars_by_day.items()
            for bar_time, *bar in bars
        }

    def _save(self, bars: Iterable[tuple[tuple, tuple]]) -> None:
        bars_by_day = {}
        for (day, bar_time), bar in bars:
            bars_by_day.setdefault(day, []).append((bar_time, *bar))
        for day, day_bars in bars_by_day.items():
            self._days.updateValue((day,), (day_bars,))


def get_prior_price_state(bars: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return the ``last_id`` and ``prices`` stored by earlier batches for each symbol in a batch of valid bars.

    If a daily ``history`` is given, its latest prices are used as the initial state.
    """

    def get_latest_bars(table: pa.Table) -> pa.Table:
        return get_last_rows_per_key(
            get_last_rows_per_key(table, ["symbol", "row_id"], ["price"]),
            ["symbol"],
            ["row_id"],
            WINDOW_SIZE,
        )

    by_symbol = map_arrow_batches(
        bars.select("symbol", "row_id", "price"), get_latest_bars
    ).groupBy("symbol")
    return by_symbol.transformWithState(
        _RecentPricesProcessor(),
        f"symbol string, {_STATE_SCHEMA}",
        "append",
        "none",
        _build_initial_state(history),
    )


def get_changed_windows(
    bars: DataFrame, history: DataFrame | None, repair_days: int | None = None
) -> DataFrame:
    """Return the bars whose window of seven ``prices`` includes a bar inserted or updated by the batch.

    If given, ``history`` seeds the windows. Bars are deduplicated by key, keeping the highest ``row_id``. Output IDs
    follow event-time order and stay the same when a bar is re-emitted with ``is_repair``.

    A late bar does not update state if earlier batches have moved its day out of the symbol's latest ``repair_days``
    days. It is passed through unchanged, with ``status`` set to ``settled``.
    """
    if repair_days is not None and repair_days < 1:
        raise ValueError("repair_days must be at least 1")
    epoch_cols = {
        "trade_date": unix_date("trade_date"),
        "bar_time": unix_micros("bar_time"),
    }
    encoded_bars = bars.select(*BAR_KEY, "row_id", "price", "volume").withColumns(
        epoch_cols
    )
    by_symbol = map_arrow_batches(
        encoded_bars, lambda table: get_last_rows_per_key(table, BAR_KEY, ["row_id"])
    ).groupBy("symbol")
    windows = by_symbol.transformWithState(
        _BarHistory(repair_days),
        _WINDOWS_SCHEMA,
        "append",
        "none",
        _build_initial_state(history),
    )
    time_cols = {
        "trade_date": date_from_unix_date("trade_date"),
        "bar_time": timestamp_micros("bar_time"),
    }
    derived_cols = {
        "row_id": coalesce(
            "refused_id",
            unix_micros("bar_time") + datediff("trade_date", to_local_date("bar_time")),
        ),
        "price": element_at("prices", -1),
        "status": when(isnull("refused_id"), OK).otherwise("settled"),
    }
    return windows.withColumns(time_cols).withColumns(derived_cols).drop("refused_id")


def _build_initial_state(history: DataFrame | None) -> GroupedData | None:
    return (
        None
        if history is None
        else get_latest_prices(history).select("symbol", "prices").groupBy("symbol")
    )
