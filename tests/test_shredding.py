"""Tests for shredding JSON payloads into typed tables. The malformed payloads are synthetic."""

import json
from collections import Counter

import pytest

from tallyhour.plans.shredding import get_payload_catalog, read_payload_table, shred
from tallyhour.queries.extract import Extract
from tallyhour.queries.upkeep import shred_payloads
from tallyhour.schemas import IDENTIFIER, RECEIVED_EVENT_SCHEMA
from tallyhour.sources import journal
from tests.support import make_event, make_events_df, collect_row_counts, stopped_at


def make_payload_batch(spark, payloads, event_type="click", first=0):
    return make_events_df(
        spark,
        [
            make_event(who=n, event_type=event_type, raw=raw)
            for n, raw in enumerate(payloads, first)
        ],
    )


def read_stored_payloads(deployment, table_name="click"):
    """Return the payload columns and `raw` for each row, omitting null values."""
    rows = (
        read_payload_table(deployment, table_name)
        .toArrow()
        .sort_by(IDENTIFIER)
        .to_pylist()
    )
    metadata_columns = set(RECEIVED_EVENT_SCHEMA.names) - {"raw"}
    return [
        {
            name: value
            for name, value in row.items()
            if name not in metadata_columns and value is not None
        }
        for row in rows
    ]


def column_types(deployment):
    return dict(
        collect_row_counts(
            get_payload_catalog(deployment).read(), "column_name", "data_type"
        ).keys()
    )


def test_infers_narrowest_type_for_each_field(spark, deployment):
    first = {
        "n": 1,
        "x": 1,
        "mixed": 1,
        "big": 2**53 + 1,
        "ok": True,
        "ctx": {"arm": "a"},
        "skus": [1, 2],
    }
    second = {
        "n": None,
        "x": 2.5,
        "mixed": "two",
        "big": 0.5,
        "ctx": {"rev": 2},
        "skus": [],
    }
    shred(
        deployment,
        "1",
        make_payload_batch(
            spark, [json.dumps(first), json.dumps(second), '{"n":1}{', "[1]", None]
        ),
    )

    assert column_types(deployment) == {
        "n": "bigint",
        "x": "double",
        "mixed": "string",
        "mixed__number": "double",
        "big": "string",
        "big__number": "double",
        "ok": "boolean",
        "ctx": "struct<arm:string,rev:bigint>",
        "skus": "array<bigint>",
    }
    coerced_fields = {
        "mixed": "1",
        "mixed__number": 1,
        "big": str(2**53 + 1),
        "big__number": 2**53,
    }
    assert read_stored_payloads(deployment) == [
        {**first, **coerced_fields, "ctx": {"arm": "a", "rev": None}},
        {
            "x": 2.5,
            "mixed": "two",
            "big": "0.5",
            "big__number": 0.5,
            "ctx": {"arm": None, "rev": 2},
            "skus": [],
        },
        {"raw": '{"n":1}{'},
        {"raw": "[1]"},
        {},
    ]


def test_later_batch_evolves_schema_and_is_appended_exactly_once(spark, deployment):
    old_payload = {
        "ms": 5,
        "code": 7,
        "ctx": {"rev": 1},
        "tags": [{"a": 1}],
        "user": {"id": 1},
        "none": None,
        "empty": {},
    }
    new_payload = {
        "ms": 5.5,
        "code": "E7",
        "ctx": {"arm": "b", "rev": 1.5},
        "tags": [{"a": 2, "b": True}],
        "user": "x",
    }
    new_payload |= {"none": [1], "empty": {"k": 1}, "new": 1}
    shred(deployment, "1", make_payload_batch(spark, [json.dumps(old_payload)]))

    second_batch_df = make_payload_batch(spark, [json.dumps(new_payload)], first=1)
    with stopped_at(journal, "_apply_step", call=2):
        shred(deployment, "2", second_batch_df)
    assert not shred(deployment, "2", second_batch_df)

    widened_fields = {
        "ms": 5.0,
        "code": "7",
        "ctx": {"arm": None, "rev": 1.0},
        "tags": [{"a": 1, "b": None}],
    }
    assert read_stored_payloads(deployment) == [
        {**widened_fields, "code__number": 7, "user": '{"id":1}', "empty": {"k": None}},
        new_payload,
    ]
    assert set(
        collect_row_counts(get_payload_catalog(deployment).read(), "row_count")
    ) == {(2,)}


def test_arbitrary_field_names_map_to_unique_columns(spark, deployment):
    payload = {
        name: n
        for n, name in enumerate(
            ["ms", "MS", "", "a.b", "a`b", "raw", "source", "job", "1e5", "é"]
        )
    }
    shred(
        deployment,
        "1",
        make_payload_batch(spark, [json.dumps(payload)], event_type="../Click"),
    )

    catalog = get_payload_catalog(deployment).read().collect()
    (row,) = read_stored_payloads(deployment, catalog[0].table_name)
    assert {entry.field_name: row[entry.column_name] for entry in catalog} == payload


def test_creates_one_table_per_event_type_at_high_cardinality(spark, deployment):
    shred(
        deployment,
        "1",
        make_events_df(
            spark,
            [make_event(event_type=f"t{n}", raw=f'{{"n":{n}}}') for n in range(501)],
        ),
    )
    assert (
        len(collect_row_counts(get_payload_catalog(deployment).read(), "table_name"))
        == 501
    )
    assert read_stored_payloads(deployment, "t500") == [{"n": 500}]


def test_wide_and_deeply_nested_payloads_are_fully_typed(spark, deployment):
    payload = {f"f{n}": n for n in range(201)} | json.loads(
        '{"a":' * 10 + "[1]" + "}" * 10
    )
    shred(deployment, "1", make_payload_batch(spark, [json.dumps(payload)]))
    assert read_stored_payloads(deployment) == [payload]


def test_all_events_are_routed_to_tables_by_event_type(
    spark, deployment, awkward_extract
):
    events_df = Extract(spark, awkward_extract).events
    shred(deployment, "1", events_df)

    metadata_columns = events_df.drop("raw").columns
    actual_counts = Counter()
    for name, event_type, count in collect_row_counts(
        get_payload_catalog(deployment).read(), "table_name", "event_type", "row_count"
    ):
        row_counts = collect_row_counts(
            read_payload_table(deployment, name), *metadata_columns
        )
        assert row_counts.total() == count and {
            row[metadata_columns.index("event_type")] for row in row_counts
        } == {event_type}
        actual_counts += row_counts
    assert actual_counts == collect_row_counts(events_df, *metadata_columns)


def test_empty_input_creates_no_tables(spark, deployment, empty_extract):
    assert shred_payloads(spark, empty_extract).isEmpty()
    with pytest.raises(ValueError, match="no payload table"):
        read_payload_table(deployment, "click")
