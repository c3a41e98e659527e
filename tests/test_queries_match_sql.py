"""Tests that each query returns the same rows, column names and types as its reference SQL."""

import json
from decimal import Decimal

import pyarrow as pa
import pytest

from tallyhour.queries.registry import QUERIES, get_query_description, get_query_sql
from tests.support import as_multiset, run_sql


def normalize_payloads(table):
    """Normalize payloads to compare exact JSON values, since ingestion may change their formatting."""

    def normalize_json(text):
        try:
            value = json.loads(text, parse_int=Decimal, parse_float=Decimal)
            return json.dumps(value, default=Decimal.as_integer_ratio)
        except (TypeError, ValueError):
            return text

    payloads = pa.array(map(normalize_json, table["raw"].to_pylist()), pa.string())
    return table.set_column(table.column_names.index("raw"), "raw", payloads)


@pytest.mark.parametrize(
    "extract", ["awkward_extract", "small_extract", "empty_extract"]
)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_sql(spark, request, name, extract):
    data_dir = request.getfixturevalue(extract)
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_query_sql(name))
    if name == "ingest_partitioned_events":
        actual = normalize_payloads(actual)
        expected = normalize_payloads(expected)

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert as_multiset(actual) == as_multiset(expected)
    assert actual.num_rows or extract != "awkward_extract"


def test_every_query_has_description():
    assert all(get_query_description(name).endswith(".") for name in QUERIES)
