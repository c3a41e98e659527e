"""Helpers for building test data, comparing results and injecting failures."""

import gzip
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhour.execution import create_local_df
from tallyhour.queries.extract import TABLES
from tallyhour.schemas import (
    BIGINT,
    HOUR,
    RECEIVED_EVENT_SCHEMA,
    STRING,
    WAREHOUSE_ROLLUP_SCHEMA,
    columns,
)


def parse_utc(text):
    return (
        None
        if text is None
        else datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    )


def make_event(event_ts="2024-01-05 10:30", who=1, received=None, **fields):
    return {
        "a_unique_identifier": who,
        "another_id": 7,
        "event_type": "click",
        "occurred_at": parse_utc(event_ts),
        "source": "web",
        "raw": "{}",
        "event_origin": "prod-app",
        "received_at": parse_utc(received or event_ts or "2024-01-05"),
        **fields,
    }


def make_events_df(spark, events):
    return create_local_df(spark, events, RECEIVED_EVENT_SCHEMA)


def make_rollup_row(
    hour="2024-01-05 10:00:00", events=1, run_ts="2024-01-05 11:15:00", **fields
):
    day = hour and hour[:10]
    values = (
        day,
        hour,
        "1",
        "7",
        "click",
        events,
        "prod-app",
        run_ts,
        f"prod-app|click|{day}|{hour}|1",
    )
    return {**dict(zip(WAREHOUSE_ROLLUP_SCHEMA.names, values)), **fields}


def make_rollups_df(spark, rows):
    return create_local_df(spark, rows, WAREHOUSE_ROLLUP_SCHEMA)


def make_json_line(event_ts="2024-01-05T10:30:00Z", who=1, **fields):
    base_fields = {
        "a_unique_identifier": who,
        "another_id": 7,
        "event_type": "click",
        "occurred_at": event_ts,
    }
    return json.dumps(
        {**base_fields, "source": "web", "raw": {"ms": 5}, **fields}, ensure_ascii=False
    )


def write_landing_file(deployment, name, lines, origin="prod-app", day="2024-01-05"):
    """Write `lines` to a gzipped file in the landing bucket."""
    path = Path(deployment.landing_root, "some-partition", origin, day, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


def stage_file(deployment, name, rows, **options):
    """Write `rows` (dictionaries or an Arrow table) to a Parquet file in the stage."""
    path = Path(deployment.stage.root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(
            rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows),
            file,
            **options,
        )
    return path


def get_data_file_mtimes(table):
    """Return the modification time of each data file in a table, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in Path(table.path).rglob("part-*")}


def corrupt_other_partitions(table, hour, origin):
    """Corrupt every data file outside the given partition to verify partition pruning."""
    for path in get_data_file_mtimes(table):
        if f"={hour}/" not in unquote(str(path)) or f"={origin}/" not in str(path):
            path.write_text("made-up damage")


def get_hourly_totals(table):
    """Return the total event count per hour in a rollup table."""
    totals = Counter()
    for row in table.read().collect():
        totals[row[HOUR]] += row.event_count
    return dict(totals)


def collect_row_counts(df, *column_names):
    """Collect a DataFrame as a multiset of row tuples, with timestamps in UTC."""
    return as_multiset((df.select(*column_names) if column_names else df).toArrow())


def as_multiset(table):
    def normalize(value):
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )


def evaluate_column_function(spark, function, texts):
    """Apply a column function to `texts` and return the results in input order."""
    df = create_local_df(
        spark,
        [{"n": n, "text": text} for n, text in enumerate(texts)],
        columns(n=BIGINT, text=STRING),
    )
    return df.orderBy("n").select(function(df.text)).toArrow().column(0).to_pylist()


def run_sql(data_dir, statement):
    """Run DuckDB SQL over the tables of an extract."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses `except Exception` handlers."""


@contextmanager
def failing_at(owner, name, call=1, error=SimulatedCrash):
    """Patch a function or method to raise `error` instead of running on the given call (1-based)."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise error
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper):
        yield


@contextmanager
def stopped_at(owner, name, call=1):
    """Inject a `SimulatedCrash` on the given call and assert that the block raises it."""
    with failing_at(owner, name, call), pytest.raises(SimulatedCrash):
        yield
