"""Small versions of the standard tables, consisting mostly of edge cases.

All data is synthetic, and much of it is deliberately malformed.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from marketlens.schemas import METRICS

# IDs exceed 32 bits, and the timestamps span a US daylight saving time transition.
FIRST_ID = 2**33
START = datetime(2025, 3, 8, 20, tzinfo=UTC)

LABELS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a",
    "a ",
    "None",
    "null",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f315",
    'say "hi"',
    "back\\slash",
    "a,b",
    "tab\tbed",
    "two\nlines",
    "cr\r",
    "\u2028",
    "\ufeffmark",
    '{"id":1}',
    "Infinity",
    "x" * 500,
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.25, 1e-8, 3e12]
EDGE_CASE_TEXTS = [
    "",
    " ",
    " 12 ",
    "+5",
    "-.5",
    "12.",
    "007",
    "1.2e+03",
    "1E-2",
    "1e",
    ".",
    "inf",
    "-Infinity",
    "+INF",
    "NaN",
    "n/a",
    "1,000",
    "1_000",
    "7d",
    "1f",
    "0x1f",
    "$14.20",
    "4%",
    "\u0661\u0662",
    "\t3",
    "3\n",
    "1 2",
    "--1",
]
INVALID_ELEMENTS = [
    "null",
    "3",
    "-1.5e3",
    "true",
    '""',
    '"text"',
    '"{\\"id\\": 1}"',
    '"\\u007b}"',
    '[{"id":"x"}]',
    "[]",
    "{}",
    '{"ID": "upper"}',
    '{"heartbeat": 1}',
    '{"platform": {"id": "inner", "name": "N"}}',
    '" {\\"id\\": 1}"',
    '{"id": 12345678.5, "name": 0.0001, "market_cap": 2}',
]
MALFORMED_JSON = [
    "",
    " ",
    "\t \r",
    "<html>busy</html>",
    "{'id': 'a'}",
    '{"id": "a"',
    '{"id": "a"} x',
    "NaN",
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a",}',
    '{"id": "a", "x": NaN}',
    '{"id": "a", "x": 01}',
    '{"id": "raw\ttab"}',
    '{"id": "\\q"}',
    '[{"id": "a"}, {"id"',
    '[{"id": "a"}]]',
    '[{"id": "a"},]',
    '[{"id": "a"}] []',
    '[{"id": "a", "x": -Infinity}]',
    '],"values":[{"id":"c"}',
    '],"values":[[{"id":"c"}]',
    "1]}",
    '{"id":"c"}],"fault":[1',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate skewed tables where one coin, poll or message accounts for about a third of rows."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "observations": [generator.observation(n) for n in generator.ids(600)],
        "api_responses": generator.with_copies(generator.responses()),
        "topic_messages": generator.with_copies(generator.messages()),
        "archive_files": generator.numbered(
            "file_id", "body", generator.bodies(), written_at=START
        ),
        "record_lines": generator.numbered("line_id", "line", generator.texts()),
        "pair_lines": generator.numbered("line_id", "line", generator.pair_lines()),
        "text_records": [generator.text_record(n) for n in generator.ids(400)],
    }


class _EdgeCaseGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(FIRST_ID, FIRST_ID + 3 * count), count)

    def numbered(self, key: str, column: str, values: list, **constants) -> list[dict]:
        return [
            {key: n, column: value, **constants}
            for n, value in zip(self.ids(len(values)), values)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def time(self) -> datetime:
        return START + timedelta(
            hours=self.randrange(60), microseconds=self.choice([0, 0, -1])
        )

    def label(self) -> str | None:
        return self.choice(["hot", self.choice(LABELS), f"coin-{self.randrange(40)}"])

    def amount(self) -> float:
        # Multiples of 0.25 produce ties, duplicate points and points exactly 0.5 apart.
        return self.choice([self.randrange(16) / 4, round(self.uniform(0, 9), 2)])

    def metrics(self, edge_cases: list) -> dict:
        overrides = {
            name: self.choice(edge_cases) for name in METRICS if self.random() < 0.15
        }
        return {name: self.amount() for name in METRICS} | overrides

    def observation(self, seq: int) -> dict:
        roi = {
            "times": self.choice(EDGE_CASE_DOUBLES),
            "currency": self.label(),
            "percentage": None,
        }
        return {
            "seq": seq,
            "snapshot_id": FIRST_ID
            + self.choice([0, self.randrange(8), self.randrange(60)]),
            "observed_at": None if self.random() < 0.2 else self.time(),
            "id": self.label(),
            "name": self.label(),
            **self.metrics(EDGE_CASE_DOUBLES),
            "symbol": self.label(),
            "roi": self.choice([None, roi]),
            "tags": self.choice([None, [], ["one", None, 'quo"te']]),
            "notice": self.choice([None] * 30 + ["\x00\x1f\u2029 long\n" * 4000]),
        }

    def record(self, indent: int | None = None) -> str:
        fields = {
            "id": self.choice([self.label()] * 9 + [12345678901234567]),
            "name": self.choice([self.label()] * 19 + [404]),
            **self.metrics(
                [None, True, {"usd": 1}, [2], 10**12, -3, 1e-8, *EDGE_CASE_TEXTS]
            ),
            "roi": self.choice(
                [None, 5, "", '{"times": 1}', {"times": " 2.5"}, {"times": 3}, {}]
            ),
            "tags": self.choice([None, [], ["a", None, [1]], "[1]", {"a": 1}]),
            "platform": self.choice(
                [None, {"id": "inner", "name": "Inner", "market_cap": 1}]
            ),
            "a.b": {"": [[{"deep": [False]}]]},
        }
        sampled_keys = self.sample(
            list(fields), len(fields) - self.choice([0, 0, 1, 2])
        )
        ascii_only = self.random() < 0.5
        return json.dumps(
            {k: fields[k] for k in sampled_keys}, indent=indent, ensure_ascii=ascii_only
        )

    def texts(self) -> list[str]:
        padded = [f" \t{self.record()}\r\n", self.record(indent=2)]
        return (
            [self.record() for _ in range(250)]
            + padded
            + INVALID_ELEMENTS
            + MALFORMED_JSON
        )

    def bodies(self) -> list[str]:
        def generate_records() -> list[str]:
            return [
                self.record(self.choice([None, 2]))
                for _ in range(self.randrange(1, 12))
            ]

        arrays = [generate_records() for _ in range(25)] + [[self.record()] * 3, []]
        arrays += [
            [*generate_records(), invalid, self.record()]
            for invalid in INVALID_ELEMENTS
        ]
        return (
            [f" [{', '.join(array)}]\n" for array in arrays]
            + INVALID_ELEMENTS
            + MALFORMED_JSON
        )

    def responses(self) -> list[dict]:
        polls = self.numbered("poll_id", "body", [*self.bodies(), None])
        statuses = [200, 429, None]
        return [
            poll | {"fetched_at": self.time(), "http_status": self.choice(statuses)}
            for poll in polls
        ]

    def messages(self) -> list[dict]:
        invalid_utf8 = [
            b'{"id": "caf\xe9"}',
            b'{"id": "\xed\xa0\x80"}',
            '{"id": 1}'.encode("utf-16"),
        ]
        values = [text.encode() for text in self.texts()] + [None, *invalid_utf8]
        return [
            {
                "msg_offset": FIRST_ID + 3 * (index // 3),
                "partition_no": index % 3,
                "msg_time": self.time(),
                "msg_key": self.choice([None, b"None", b"\xff"]),
                "msg_value": value,
            }
            for index, value in enumerate(values + values[:5])
        ]

    def pair_lines(self) -> list[str]:
        def generate_line() -> str:
            value = self.choice(
                [self.amount(), self.amount(), "None", self.choice(EDGE_CASE_TEXTS)]
            )
            prefix = self.choice(["", "", " ", "\t"])
            suffix = self.choice(["", "", "\r", "\t", "\t1"])
            return f"{prefix}{self.label()}\t{value}{suffix}"

        return [generate_line() for _ in range(400)] + [
            "",
            "\t",
            "no tab 5",
            "\t5",
            "a\t\t5",
            "a\t1e999",
        ]

    def text_record(self, record_no: int) -> dict:
        values = self.metrics([None, *EDGE_CASE_TEXTS])
        texts = {
            name: value if value is None else str(value)
            for name, value in values.items()
        }
        return {
            "record_no": record_no,
            "id": self.label(),
            "name": self.label(),
            **texts,
        }
