"""Generate a small edge-case dataset. All text, whether valid or malformed, is synthetic.

IDs are not in time order, timestamps cluster around significant boundaries, and rows are skewed toward one symbol.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import make_arrow_table
from tickmood import schemas
from tickmood.queries.defaults import PRIMARY_SYMBOL

SYMBOLS = [PRIMARY_SYMBOL] * 5 + [
    "TALMIRO:VQJSKUSDT",
    "orvexa:btcusdt",
    ' a,"b"\\#/ ',
    "",
    "Ünï:😀",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
INVALID_NUMBERS = [None, "n/a", "12.5", True, [1], {"p": 1}]
INVALID_STRINGS = [None, 7, False, ["x"], {"name": "x"}]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-02-30T10:00:00Z",
    "2024-05-10",
    "2024-05-10 10:00:00",
    "2024-05-10T24:00:00",
    "2024-05-10T10:00:60Z",
    "2024-05-10T10:00:00.1234567Z",
    "2024-05-10T10:00:00+0700",
    " 2024-05-10T10:00:00Z",
    "2024-05-10T10:00:00Z\n",
    "2024-5-10T10:00:00",
]
CLOCK_TIMES = [
    "00:00:00",
    "00:03:59.999999",
    "00:04:00",
    "09:29:59.999999",
    "09:30:00",
    "12:30:00",
    "16:04:59.999999",
    "16:05:00",
    "16:59:59.999999",
    "17:00:00",
    "23:00:00",
    "23:00:00.000001",
    "23:04:00",
    "23:59:59.999999",
]
LEXICON = [
    ("the", "the", True, 9, 9, 9),
    ("of", "of", True, 0, 0, 0),
    ("οδος", "οδος", True, 0, 0, 0),
    ("gains", "gain", False, 0, 0, 1),
    ("gain", "gained", False, -1, 0, 5),
    ("falls", "fall", False, 1, 0, 0),
    ("fall", "fall", False, 5, 0, -1),
    ("flat", "flat", False, 0, 5, 0),
    ("was", "the", False, 0, 1, 0),
    ("Big", "HUGE", False, 0, 0, 7),
    ("huge", "huge", False, 2, 2, 2),
    ("café", "ca fé", False, 0, 3, 0),
    ("!", "bang", False, 1, 0, 0),
    ("gone", "", False, 0, 0, 0),
]
WORDS = [entry[0] for entry in LEXICON] + [
    "The",
    "ΟΔΟΣ",
    "Gains",
    "CAFÉ",
    "cafe\u0301",
    "bitCOINs",
    "Bitcoin",
    "ＢＩＴ",
    "it's",
    "a_b",
    "_",
    "x",
    "3.5%",
    "½",
    "😀",
    "岚币",
    "\u200b",
    '"so"',
    "back\\",
    "a,b",
    "#tag",
    "\U0001d49c\U0001d49c",
    "\uff5e\uff5e",
    "«»",
]
SEPARATORS = [" "] * 8 + ["", "\t", "\n", "\r\n", "\u00a0", "\u3000", "\u0085"]
SENTIMENT_WORDS = {"negative": "falls", "neutral": "flat", "positive": "gains"}


class RandomDataGenerator(random.Random):
    """Generate random values for the test tables, with occasional edge cases."""

    def mostly(
        self, value: object, edge_cases: list, edge_case_rate: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def numbered(self, rows: list[tuple], copies: int = 0) -> list[tuple]:
        ids = self.sample(range(2**40, 2**40 + 9 * len(rows), 3), len(rows))
        rows_with_ids = [(row_id, *row) for row_id, row in zip(ids, rows)]
        return rows_with_ids + self.choices(rows_with_ids, k=copies)

    def symbol(self) -> str | None:
        return self.mostly(self.choice(SYMBOLS), [None], 0.03)

    def price(self, edge_cases: list = NON_FINITE_VALUES) -> object:
        return self.mostly(
            self.choice([self.randrange(20_000) / 2, 100.0, 0.0, -2.5, 0.0078125]),
            edge_cases,
        )

    def volume(self, edge_cases: list = NON_FINITE_VALUES) -> object:
        return self.mostly(self.randrange(4000) / 16, edge_cases)

    def time(self, start_date: str = "2024-05-04", days: int = 18) -> datetime:
        day_in_range = date.fromisoformat(start_date) + timedelta(self.randrange(days))
        day = self.mostly(day_in_range, ["1969-12-31", "2024-03-10"], 0.02)
        return datetime.fromisoformat(
            f"{day}T{self.choice([*CLOCK_TIMES, '02:30:00', '07:30:00'])}"
        )

    def written(
        self, timestamp: datetime, edge_cases: list = INVALID_TIMESTAMPS
    ) -> object:
        offset_hours, tz_suffix = self.choice(
            [(0, ""), (0, "Z"), (7, "+07:00"), (-5.5, "-05:30")]
        )
        return self.mostly(
            (timestamp + timedelta(hours=offset_hours)).isoformat() + tz_suffix,
            edge_cases,
        )

    def text(self, word_limit: int = 12) -> str | None:
        words = "".join(
            self.choice(WORDS) + self.choice(SEPARATORS)
            for _ in range(self.randrange(word_limit))
        )
        return self.mostly(words, [None, "", " \u00a0", "the of"])

    def without_some(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.02}

    def document(self, fields: dict) -> str | None:
        body = json.dumps(self.without_some(fields), ensure_ascii=self.random() < 0.5)
        malformed = [
            body[:-1],
            body[:20],
            body * 2,
            f"{body},{body}",
            f"{body} x",
            f"{body}}}",
            f"[{body}]",
        ]
        return self.mostly(
            self.mostly(body, [f" \t{body}\r\n"]),
            [*malformed, None, "", "null", "7", "{}", "ping"],
        )

    def walk(self, days: int) -> list[float]:
        return [
            round(100 + 10 * math.sin(day / 3) + self.random(), 3)
            for day in range(days)
        ]


def _generate_trades(dice: RandomDataGenerator) -> list[tuple]:
    def make_trade() -> tuple:
        time = dice.time()
        delay = dice.choice(
            [0, 0, 0, 600, 600.000002, 4200, 4200.000001, 3 * 86_400, -5 * 86_400]
        )
        return (
            dice.symbol(),
            dice.mostly(time, [None]),
            time + timedelta(seconds=delay),
            dice.price(),
            dice.volume(),
        )

    return dice.numbered([make_trade() for _ in range(700)])


def _generate_trade_frames(dice: RandomDataGenerator) -> list[tuple]:
    def make_trade() -> object:
        millis = dice.mostly(
            1_718_612_017_053,
            [None, -1, 0, 1.5, "7", 253_402_300_799_999, 253_402_300_800_000],
            0.3,
        )
        fields = {
            "s": dice.mostly(dice.symbol(), INVALID_STRINGS),
            "t": millis,
            "c": [1],
        }
        numeric_fields = {
            "p": dice.price(INVALID_NUMBERS),
            "v": dice.mostly(3, [*INVALID_NUMBERS, 10**30]),
        }
        return dice.mostly(
            dice.without_some(fields | numeric_fields),
            [None, 5, '{"s":"x","p":1,"v":1}', []],
        )

    def make_frame() -> tuple:
        data = dice.mostly(
            [make_trade() for _ in range(dice.randrange(5))],
            [None, "none", {"s": "x", "p": 1, "v": 1}],
        )
        return dice.time(days=2), dice.document({"data": data, "type": "trade"})

    return dice.numbered([make_frame() for _ in range(200)])


def _generate_bar_messages(dice: RandomDataGenerator) -> list[tuple]:
    def make_message() -> tuple:
        time = dice.time("2024-05-28", 4)
        fields = {
            "symbol": dice.mostly(dice.symbol(), [*INVALID_STRINGS, "RARE"]),
            "@timestamp": dice.written(time),
        }
        numeric_fields = {
            "price": dice.price(INVALID_NUMBERS),
            "volume": dice.volume(INVALID_NUMBERS),
            "Price": 1,
        }
        return dice.mostly(time, [datetime(2024, 6, 1)], 0.004), dice.document(
            fields | numeric_fields
        )

    return dice.numbered([make_message() for _ in range(500)], copies=60)


def _generate_forecast_store(dice: RandomDataGenerator) -> list[tuple]:
    def make_record() -> tuple:
        time = dice.time()
        target_time = dice.mostly(
            time + timedelta(dice.choice([7, 7, 1, 0, -2])), [None]
        )
        return (
            dice.symbol(),
            dice.mostly(time, [None]),
            dice.price(),
            target_time,
            dice.price(),
            dice.volume(),
        )

    null_timestamp_row = ("NO:TIME", None, 1.0, datetime(2024, 5, 9), 2.0, 3.0)
    archived_row = ("AGREED", datetime(2024, 5, 9), 1.0, None, math.nan, 3.0)
    return dice.numbered(
        [*(make_record() for _ in range(900)), null_timestamp_row, archived_row]
    )


def _generate_archive_lines(dice: RandomDataGenerator) -> list[tuple]:
    def make_line() -> str:
        times = {
            "timestamp": dice.written(dice.time()),
            "prediction_time": dice.written(dice.time(), INVALID_STRINGS),
        }
        numeric_fields = {
            name: dice.price(INVALID_NUMBERS)
            for name in ["price", "predicted_price", "volume"]
        }
        return (
            dice.document(
                {
                    "symbol": dice.mostly(dice.symbol(), INVALID_STRINGS),
                    **times,
                    **numeric_fields,
                }
            )
            or " \t\r\n"
        )

    def make_series(
        symbol: str, prices: list[float], missing_days: set[int]
    ) -> list[str]:
        times = (
            (datetime(2023, 6, 1, 23) + timedelta(day)).isoformat()
            for day in range(len(prices))
        )
        records = (
            {"symbol": symbol, "timestamp": time, "price": price}
            for time, price in zip(times, prices)
        )
        return [
            json.dumps(record)
            for day, record in enumerate(records)
            if day not in missing_days
        ]

    lines = make_series(PRIMARY_SYMBOL, dice.walk(272), {89, 180}) + make_series(
        SYMBOLS[7], dice.walk(160), set()
    )
    lines += (
        make_series("FLAT", [1.0] * 95, set())
        + make_series("SHORT", dice.walk(89), set())
        + [make_line() for _ in range(300)]
    )
    lines += [
        "\u00a0",
        '{"symbol": "AGREED", "timestamp": "2024-05-09T07:00:00+07:00", "price": 1, "volume": 3}',
    ]
    return dice.numbered([(line,) for line in lines])


def _generate_price_history(dice: RandomDataGenerator) -> list[tuple]:
    suffixes = [
        "",
        " 00:00:00+07:00",
        " 23:59:59-05:00",
        " 02:30:00",
        " 25:00:00",
        "T01:02:03",
        "x",
        '\n"',
    ]
    invalid_dates = [None, "", "Date", "2023-02-29", "2023-2-3", " 2023-02-03"]
    lengths = {
        PRIMARY_SYMBOL: 120,
        SYMBOLS[7]: 60,
        "": 45,
        "ONE": 1,
        "EIGHT": 8,
        "ELEVEN": 11,
        "UNTESTED": 29,
    }
    closes = {
        **{symbol: dice.walk(days) for symbol, days in lengths.items()},
        SYMBOLS[5]: [2.0] * 50,
    }
    rows = [
        (
            symbol,
            dice.mostly(
                f"{date(2024, 2, 1) + timedelta(day)}{dice.choice(suffixes)}",
                invalid_dates,
            ),
            None,
            close,
        )
        for symbol, prices in closes.items()
        for day, price in enumerate(prices)
        for close in [
            dice.mostly(price, NON_FINITE_VALUES),
            *([price + 0.37] if symbol == PRIMARY_SYMBOL else []),
        ]
    ]
    return dice.numbered(rows)


def _generate_run_log(dice: RandomDataGenerator) -> list[tuple]:
    def make_line() -> str:
        parts = [
            f"Date: {dice.mostly('2024-01-05', ['unknown', '2024-02-30', '2024-13-01, Date: 2024-01-06'], 0.2)}",
            f"Model: {dice.mostly(f'/srv/model store/{dice.randrange(9)}.model', ['', ' '])}",
            f"Scaler: {dice.mostly('./range.scaler', [''])}",
            f"Train Samples: {dice.mostly(158, ['many', '9' * 30, '٣'])}",
            f"RMSE: {dice.mostly(dice.randrange(1, 60) / 4, ['nan', '-1', '7.', '1e-3', '010', 'nan, RMSE: 3'], 0.2)}",
        ]
        return dice.mostly(
            ", ".join(part for part in parts if dice.random() > 0.08),
            ["", "WARNING worker lost"],
        )

    return dice.numbered([(dice.choice(SYMBOLS), make_line()) for _ in range(200)])


def _generate_article_pages(dice: RandomDataGenerator) -> list[tuple]:
    def make_article() -> object:
        fields = {
            "source": dice.mostly(
                {
                    "id": None,
                    "name": dice.mostly("Wire", [*INVALID_STRINGS, "wire ", ""]),
                },
                [None, "Wire"],
            ),
            "title": dice.mostly(dice.choice(["A", "a", "", 'é"\n']), INVALID_STRINGS),
            "description": dice.mostly(dice.text(), INVALID_STRINGS),
            "publishedAt": dice.written(
                datetime(2024, 5, dice.randrange(1, 4), 23, 30)
            ),
        }
        return dice.mostly(dice.without_some(fields), [None, 3, "{}", [], {}])

    def make_page() -> tuple:
        articles = dice.mostly(
            [make_article() for _ in range(dice.randrange(6))], [None, {"title": "A"}]
        )
        return dice.time(), dice.document({"status": "ok", "articles": articles})

    return dice.numbered([make_page() for _ in range(80)])


def _generate_article_messages(dice: RandomDataGenerator) -> list[tuple]:
    def make_story() -> tuple:
        return (
            dice.text(4),
            dice.text(),
            dice.written(dice.time()),
            dice.choice(["Wire", " wire", "", None]),
        )

    def make_metadata() -> tuple:
        language = dice.mostly("en", [None, "EN", "en ", "de"], 0.3)
        return dice.time(), language, dice.choice([None, 0, 5, 5, -(2**63), 2**63 - 1])

    stories = [make_story() for _ in range(350)]
    stories += [
        ("long", "gains falls unheard flat " * 1500, "2024-05-10T10:00:00Z", None),
        (None,) * 4,
        ("",) * 4,
    ]
    return dice.numbered(
        [
            (*story, *make_metadata())
            for story in stories + dice.choices(stories, k=150)
        ],
        copies=40,
    )


def _generate_news_store(dice: RandomDataGenerator) -> list[tuple]:
    sources = ["Wire", "Wire", "wire ", "", None, "No source"]
    labels = [
        "Positive",
        "Negative",
        "Negative",
        "Neutral",
        "positive",
        " Negative",
        "",
        None,
    ]
    stories = [
        (
            dice.text(3),
            dice.text(),
            dice.mostly(dice.time(), [None]),
            dice.choice(sources),
        )
        for _ in range(150)
    ]
    with_duplicates = (
        stories
        + dice.choices(stories, k=100)
        + [("Hot", "copy", datetime(2024, 5, 12), "Wire")] * 1100
    )
    rows = dice.numbered(
        [
            (*story, dice.mostly(dice.time(), [None]), dice.choice(labels))
            for story in with_duplicates
        ]
    )
    return [(f"{dice.choice('nNé😀～')}{row_id}", *row) for row_id, *row in rows]


def _generate_labelled_news(dice: RandomDataGenerator) -> list[tuple]:
    def make_row() -> tuple:
        label = dice.choice(list(SENTIMENT_WORDS))
        text = dice.mostly(
            f"Update: {SENTIMENT_WORDS[label]} {dice.text() or ''}",
            [None, "", " ", '"', "\\", "\r", "a\n"],
        )
        return dice.mostly(label, [None, "", "Positive", " neutral", "#mixed"]), text

    return dice.numbered([*(make_row() for _ in range(300)), (None, None)])


_TABLE_GENERATORS = {
    "trades": _generate_trades,
    "trade_frames": _generate_trade_frames,
    "bar_messages": _generate_bar_messages,
    "forecast_store": _generate_forecast_store,
    "archive_lines": _generate_archive_lines,
    "price_history": _generate_price_history,
    "run_log": _generate_run_log,
    "article_pages": _generate_article_pages,
    "article_messages": _generate_article_messages,
    "news_store": _generate_news_store,
    "labelled_news": _generate_labelled_news,
    "lexicon": lambda dice: LEXICON,
}


def write_tables(data_dir: Path, seed: int = 0, most_rows: int | None = None) -> str:
    """Write each table as Parquet, optionally limited to its first ``most_rows`` rows, and return the directory."""
    for name, generate_rows in _TABLE_GENERATORS.items():
        rows = generate_rows(RandomDataGenerator(f"{seed}:{name}"))[:most_rows]
        pq.write_table(
            make_arrow_table(schemas.DATASET_SCHEMAS[name], rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
