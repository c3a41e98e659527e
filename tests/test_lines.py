"""Tests for parsing JSON lines. Malformed lines are synthetic test data."""

import json
import random
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhour.execution import create_local_df, session_settings
from tallyhour.functions.json_shapes import VARIANT_SETTINGS, parse_object_fields
from tallyhour.operators.lines import parse_lines
from tallyhour.schemas import IDENTIFIER, RAW_LINE_SCHEMA
from tests.support import evaluate_column_function, make_json_line, parse_utc


def parse_texts(spark, texts):
    lines_df = create_local_df(
        spark,
        [{"line_no": n, "line_text": text} for n, text in enumerate(texts)],
        RAW_LINE_SCHEMA,
    )
    return parse_lines(lines_df.repartition(2)).toArrow().sort_by("line_no").to_pylist()


def parse_field_values(spark, field, values):
    """Map each JSON value of `field` to its parsed value, or to the line's verdict if it is invalid."""
    parsed = parse_texts(spark, [f'{{"{field}": {value}}}' for value in values])
    return {
        value: row[field] if row["verdict"] == "good" else row["verdict"]
        for value, row in zip(values, parsed)
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ids_are_rounded_half_to_even_and_must_fit_32_bits(spark, ansi):
    expected = {
        "0.5": 0,
        "1.5": 2,
        "2.5": 2,
        "-1.5": -2,
        "2.0": 2,
        '"12"': 12,
        '"2.5"': 2,
        "1e3": 1000,
        "1e-99": 0,
    }
    expected |= {
        "true": 1,
        '"false"': 0,
        "null": None,
        "-0": 0,
        "2147483647.4": 2**31 - 1,
        "-2147483648.5": -(2**31),
    }
    expected |= {
        "2.50000000000000001": 3,
        f"2.5{'0' * 40}1": 3,
        f'"3.4{"9" * 40}"': 3,
        f"2.5{'0' * 40}": 2,
    }
    invalid_values = [
        "3000000000",
        "2147483647.5",
        "1e99",
        '"x"',
        '""',
        '" 1"',
        '"+1"',
        '"01"',
        '"TRUE"',
        "[3]",
        '{"a":1}',
    ]
    expected |= dict.fromkeys(
        [*invalid_values, '"1\\n"', '"\\u0661"'], "bad_identifier"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_field_values(spark, IDENTIFIER, expected) == expected


def test_timestamps_apply_offset_and_default_to_utc(spark):
    expected = {
        '"2024-01-01"': parse_utc("2024-01-01"),
        '"2024-01-01 10:59:59.999"': parse_utc("2024-01-01 10:59:59.999"),
        '"2024-01-01T23:30:00-05:00"': parse_utc("2024-01-02 04:30"),
        '"2024-01-01T00:00:00.000001-00:30"': parse_utc("2024-01-01 00:30:00.000001"),
        '"2024-03-01T00:00:00+23:59"': parse_utc("2024-02-29 00:01"),
        "null": None,
    }
    invalid_values = [
        "1704103500",
        '"nope"',
        '""',
        '"2023-02-29"',
        '"2024-01-01T24:00:00"',
        '"2024-01-01T10:00"',
    ]
    invalid_values += [
        '"2024-01-01Z"',
        '"2024-1-1"',
        '"2024-01-01T10:00:00.1234567"',
        '"2024-01-01T10:00:00+0100"',
    ]
    expected |= dict.fromkeys(invalid_values, "bad_time")
    assert parse_field_values(spark, "occurred_at", expected) == expected


def test_numeric_literal_is_preserved_in_any_position(spark):
    numbers = [
        "1.50",
        "-0",
        "-0.0",
        "1e2",
        "-2E-3",
        "1.0e+2",
        "9" * 18,
        "9" * 19,
        f"-{'9' * 1200}",
    ]
    templates = ["%s", "[%s]", "[%s,1]", "[1,%s]", '{"a":%s}', '["\\"\\\\",%s,"x"]']
    expected = {
        template % f"{whitespace}{number}{whitespace}": template % number
        for number in numbers
        for template in templates
        for whitespace in ("", " ", "\t\r\n")
    }
    expected['"a:1.50,b"'] = "a:1.50,b"
    assert parse_field_values(spark, "raw", expected) == expected


def test_string_fields_store_non_string_values_as_json(spark):
    expected = {
        "12": "12",
        "true": "true",
        '""': "",
        '" A\\u00e9\\n"': " Aé\n",
        "[1,2]": "[1,2]",
        "null": None,
    }
    expected |= {
        number: number
        for number in [
            "1.50",
            "-0",
            "1e400",
            "1E+2",
            "9" * 1200,
            '[1.0,{"a":-0.0},"2.0"]',
        ]
    }
    assert parse_field_values(spark, "event_type", expected) == expected


def test_fields_are_matched_by_exact_name_in_any_order(spark):
    (row,) = parse_texts(
        spark,
        [
            '{"extra": 9, "Source": "x", "raw": {"another_id": 5}, "\\u0061_unique_identifier": 1}'
        ],
    )
    assert (row["verdict"], row[IDENTIFIER], row["another_id"], row["source"]) == (
        "good",
        1,
        None,
        None,
    )
    assert json.loads(row["raw"]) == {"another_id": 5}


def test_line_must_be_exactly_one_strict_json_object(spark):
    expected = dict.fromkeys(["", " \t\r"], "blank") | dict.fromkeys(
        ["{}", " { } ", make_json_line() + "\r"], "good"
    )
    malformed = [
        make_json_line()[:-1],
        make_json_line() * 2,
        make_json_line() + ",",
        make_json_line() + "}",
        "[]",
        f"[{make_json_line()}]",
        "null",
        "1",
        "}",
        "\u00a0",
    ]
    malformed += [
        "{'a': 1}",
        '{"a": 1,}',
        "{,}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        "{} // note",
        "\ufeff{}",
    ]
    expected |= dict.fromkeys(malformed, "malformed")
    assert {
        row["line_text"]: row["verdict"] for row in parse_texts(spark, expected)
    } == expected


def test_parses_large_line_with_many_numbers_and_escapes(spark):
    payload = json.dumps(
        [*range(100_000), '\\"' * 100_000, *[0.5] * 100_000], separators=(",", ":")
    )
    assert parse_field_values(spark, "raw", [payload]) == {payload: payload}


def test_verdict_reports_first_invalid_field(spark):
    parsed = parse_texts(
        spark,
        [
            make_json_line("x", who="x", another_id="x"),
            make_json_line("x", another_id="x"),
        ],
    )
    assert [row["verdict"] for row in parsed] == ["bad_identifier", "bad_another_id"]


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            text, parse_constant=reject_constant, parse_int=Decimal, parse_float=Decimal
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def plain_id(value):
    if isinstance(value, str) and re.fullmatch(r"true|false|[-+.eE0-9]+", value):
        value = json.loads(value, parse_int=Decimal, parse_float=Decimal)
    if (
        not isinstance(value, (bool, Decimal))
        or not -(2**31) - 0.5 <= value < 2**31 - 0.5
    ):
        raise ValueError(value)
    return round(value)


def plain_time(value):
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        raise ValueError(value)
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def reference_parse(text):
    """Parse a line with the standard library. Return its IDs and timestamp, or its verdict if blank or invalid."""
    document = parse_strict_json_object(text)
    if document is None:
        return "malformed" if text.strip(" \t\r") else "blank"
    values = []
    for name, convert, reason in [
        (IDENTIFIER, plain_id, "bad_identifier"),
        ("another_id", plain_id, "bad_another_id"),
        ("occurred_at", plain_time, "bad_time"),
    ]:
        try:
            values.append(
                None if document.get(name) is None else convert(document[name])
            )
        except ValueError:
            return reason
    return values


@pytest.fixture(scope="module")
def damaged_lines():
    """Fuzz valid lines by randomly inserting, replacing or deleting up to two characters."""
    rng = random.Random(3)
    seed_lines = [
        make_json_line(),
        make_json_line(
            "2024-02-29 23:59:59.25-08:00",
            who="12.5",
            another_id=True,
            raw=[{"a": "}"}, None, -1.5e3, "\\"],
        ),
        '{"another_id":2147483647,"occurred_at":"2024-12-31","x":{"y":[]}}',
        "{}",
    ]
    texts = []
    for _ in range(6000):
        text = rng.choice(seed_lines)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \t\r.-+eE0159TZé\0'])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def test_fuzzed_lines_match_reference_parser(spark, damaged_lines):
    for row in parse_texts(spark, damaged_lines):
        actual = (
            [row[IDENTIFIER], row["another_id"], row["occurred_at"]]
            if row["verdict"] == "good"
            else row["verdict"]
        )
        assert actual == reference_parse(row["line_text"]), row["line_text"]


def test_fuzzed_lines_preserve_exact_payload_values(spark, damaged_lines):
    for row in parse_texts(spark, damaged_lines):
        payload = row["verdict"] == "good" and parse_strict_json_object(
            row["line_text"]
        ).get("raw")
        if isinstance(payload, (dict, list)):
            assert (
                json.loads(row["raw"], parse_int=Decimal, parse_float=Decimal)
                == payload
            ), row["line_text"]


def test_fields_are_extracted_only_from_strict_json_objects(spark, damaged_lines):
    texts = [*damaged_lines, '{"twice": 1, "twice": "2"}']
    with session_settings(spark, VARIANT_SETTINGS):
        actual = evaluate_column_function(
            spark, lambda text: F.sort_array(parse_object_fields(text).key), texts
        )
    for text, field_names in zip(texts, actual):
        document = parse_strict_json_object(text)
        assert field_names == (None if document is None else sorted(document)), text
