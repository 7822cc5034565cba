"""Test column expressions against Python's parsers and hash functions."""

import json
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import json_text
from marketlens.functions.hashing import laplace_noise, trailing_zeros
from marketlens.functions.numbers import floor_double, parse_finite, parse_number
from marketlens.schemas import build_record_schema
from marketlens.sources.tables import create_literal_table
from tests.support import plain
from tests.support.awkward import MALFORMED_JSON, EDGE_CASE_TEXTS, INVALID_ELEMENTS
from tests.support.tables import collect_rows

TRICKY_TEXT = st.text('{}[]",:\\ \nid1\u00e9\U0001f315\x00', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**50), 10**50)
    | st.floats(allow_nan=False, allow_infinity=False)
    | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["id", "market_cap"]) | TRICKY_TEXT, children, max_size=3
    ),
    max_leaves=8,
)


def evaluate(spark, expression, values, value_type="string"):
    df = create_literal_table(spark, enumerate(values), f"n int, value {value_type}")
    rows = collect_rows(df.select("n", expression(F.col("value")).alias("result")))
    return [row["result"] for row in sorted(rows, key=lambda row: row["n"])]


def generate_mutated_json(count):
    """Yield synthetic JSON with one or two characters deleted, duplicated or replaced."""
    rng = random.Random(5)
    record = '{"id":"a\\"b","x":[1,-2.5e3,{"y":null}],"name":7,"z":true}'
    for _ in range(count):
        text = rng.choice([record, f"[{record},{{}}]", f'[{record},"s",[3]]'])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            replacement = rng.choice(
                ["", text[pos] * 2, *"{}[]\",:'\\ 0e.-+\t\x0c\x00"]
            )
            text = text[:pos] + replacement + text[pos + 1 :]
        yield text


def assert_parses_like_python(spark, texts):
    schema = build_record_schema("name")

    def apply_parsers(text):
        return F.struct(
            json_text.is_json(text).alias("is_json"),
            json_text.parse_object(text, schema).alias("object"),
            json_text.parse_objects(text, schema).alias("objects"),
            json_text.elements(text).alias("records"),
            json_text.elements(text, keep_strays=True).alias("elements"),
        )

    for text, actual in zip(texts, evaluate(spark, apply_parsers, texts)):
        expected = plain.parse_json(text)
        assert actual["is_json"] == (expected is not plain.NOT_JSON), text
        assert (actual["object"] is not None) == isinstance(expected, dict), text
        if isinstance(expected, list):
            assert repr(
                [json.loads(element) for element in actual["elements"]]
            ) == repr(expected), text
            records = [
                element if isinstance(element, dict) else None for element in expected
            ]
            assert repr([json.loads(record) for record in actual["records"]]) == repr(
                records
            ), text
            is_parsed = [fields is not None for fields in actual["objects"]]
            assert is_parsed == [
                isinstance(element, dict) for element in expected
            ], text
        else:
            assert (
                actual["elements"] is actual["records"] is actual["objects"] is None
            ), text


def test_parses_only_strict_json(spark):
    array_texts = [f"[{text}]" for text in INVALID_ELEMENTS + MALFORMED_JSON]
    assert_parses_like_python(
        spark,
        [
            None,
            *INVALID_ELEMENTS,
            *MALFORMED_JSON,
            *array_texts,
            *generate_mutated_json(3000),
        ],
    )


def test_elements_preserve_values_not_representable_as_double_or_utf8(spark):
    texts = [
        '[{"a":1e999}]',
        '[{"a":"\\ud83d"}]',
        '[{"a":-0.0,"b":1.0}]',
        '[{"a":1,"a":2},1e999]',
    ]
    assert_parses_like_python(spark, texts)


def test_number_in_string_field_preserves_formatting(spark):
    numbers = [
        "12345678.5",
        "0.0001",
        "1.50",
        "-0",
        "0",
        "1e3",
        "1E+400",
        "7",
        "1" * 30,
    ]
    records = [
        f'{{"x": {{"id": 2.50}}, "\\u0069d" : {n}, "name": "1.5"}}' for n in numbers
    ]
    schema = build_record_schema("id", "name")
    verbatim_fields = ["id", "name"]

    def apply_parsers(record):
        body = F.concat(F.lit("["), record, F.lit("]"))
        element = json_text.elements(body, spelled=verbatim_fields)[0]
        parsed = [
            json_text.parse_object(text, schema, verbatim_fields)
            for text in (record, element)
        ]
        parsed.append(json_text.parse_objects(body, schema, verbatim_fields)[0])
        return F.array(*(fields[name] for fields in parsed for name in verbatim_fields))

    assert evaluate(spark, apply_parsers, records) == [
        [number, "1.5"] * 3 for number in numbers
    ]


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(JSON_VALUES, min_size=30, max_size=30),
    st.booleans(),
    st.sampled_from([None, 2]),
)
def test_parses_arbitrary_json_values(spark, values, ascii_only, indent):
    values = [*values, *([value] for value in values), values]
    texts = [
        json.dumps(value, ensure_ascii=ascii_only, indent=indent) for value in values
    ]
    assert_parses_like_python(spark, texts)


def test_parses_long_strings_with_many_escapes(spark):
    assert_parses_like_python(
        spark, [json.dumps([{"notice": '"\\\n\u00e9' * 50_000}, 1])]
    )


@pytest.mark.parametrize(
    ("record", "number", "expected"),
    [
        ('{"a":1.0, "cap" : 5 ,"b":"x"}', 2.5, '{"a":1.0, "cap":2.5 ,"b":"x"}'),
        ('{"cap":" 5 "}', 2.5, '{"cap":2.5}'),
        ('{"in":{"cap":7},"cap":5}', 2.5, '{"in":{"cap":7},"cap":2.5}'),
        ('{"in":{"cap":7},"c\\u0061p":5}', 2.5, '{"in":{"cap":7},"c\\u0061p":2.5}'),
        ('{"cap":4,"cap":5}', 2.5, '{"cap":2.5,"cap":2.5}'),
        ('{"say":"\\"cap\\":9","cap":5}', 2.5, '{"say":"\\"cap\\":9","cap":2.5}'),
        ('{"cap":{"usd":[5]},"b":[]}', None, '{"cap":null,"b":[]}'),
        ('{"in":{"cap":7}}', None, '{"in":{"cap":7}}'),
        ("{}", None, "{}"),
    ],
)
def test_replace_number_changes_only_top_level_field(spark, record, number, expected):
    def replace_cap(text):
        return json_text.replace_number(text, "cap", F.lit(number).cast("double"))

    assert evaluate(spark, replace_cap, [record]) == [expected]


def test_parse_finite_accepts_only_ascii_decimals(spark):
    texts = [None, "1e999", "1e-999", "9" * 400, "0.1", *EDGE_CASE_TEXTS]
    assert evaluate(spark, parse_finite, texts) == [
        plain.parse_metric(text) for text in texts
    ]


def test_infinity_parsing_is_case_insensitive(spark):
    texts = ["inf", " -Infinity ", "+INF", "infinit", "\u0131nf", "nan"]
    assert evaluate(spark, parse_number, texts) == [
        math.inf,
        -math.inf,
        math.inf,
        None,
        None,
        None,
    ]


def test_floor_double_handles_values_outside_int64_range(spark):
    values = [-0.5, 2.75, 1e300, -1e300]
    assert evaluate(spark, floor_double, values, "double") == [-1, 2, 1e300, -1e300]


def test_trailing_zeros_match_sha256_reference(spark):
    ids = ["", "caf\u00e9", *(f"coin-{number}" for number in range(3000))]
    assert evaluate(spark, trailing_zeros, ids) == list(map(plain.trailing_zeros, ids))
    known_ids = ["coin-0", "coin-3", "coin-121", None]
    assert evaluate(spark, trailing_zeros, known_ids) == [0, 4, 7, None]


def test_noise_follows_laplace_distribution(spark):
    count, scale = 20_000, 3.0
    noise_df = spark.range(count).select(laplace_noise(["id"], 7, scale).alias("draw"))
    for rank, draw in enumerate(sorted(row["draw"] for row in collect_rows(noise_df))):
        expected_cdf = 0.5 + math.copysign(
            0.5 - 0.5 * math.exp(-abs(draw) / scale), draw
        )
        assert abs(expected_cdf - rank / count) < 2 / math.sqrt(count)
